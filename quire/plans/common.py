"""Shared steps of the table-driven jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators.documents import analyse
from quire.sources.corpus import dump_records, stop_list


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than cores.

    A small table stored as one row group is read by one task; the per-row
    text work that follows is the expensive part, so it is worth one
    round-robin exchange. A large input already has many splits and is left
    as it is, without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def analysed_dump(spark: SparkSession, tables_dir: str, list_name: str = "short") -> DataFrame:
    """`wiki_dump` records with `doc_name` and `kept` tokens (stop list `list_name`)."""
    records = spread(dump_records(spark, tables_dir))
    return analyse(records, stop_list(spark, tables_dir, list_name))
