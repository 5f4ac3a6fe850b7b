"""Readers for `[[Title]] body` text corpora, stop lists and their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A record ends at every newline followed by two opening brackets, and the
# reader consumes that delimiter.
RECORD_DELIMITER = "\n[["


def read_corpus(spark: SparkSession, paths: str | list[str], delimiter: str = RECORD_DELIMITER) -> DataFrame:
    """One row per record of the text files: `record_id, dump_file, value`.

    The scan is splittable: Spark cuts large files into splits and a record
    that crosses a split boundary is read whole by the split it starts in.
    Only a file's first record keeps its leading `[[`, a carriage return
    before a delimiter stays, a byte-order mark at the start of a file is
    skipped, and a file that starts with the delimiter gives an empty first
    record. `record_id` is a surrogate assigned on the scan,
    unique within this read; it depends on the splits, so it is not a
    stable key across reads.
    """
    raw = spark.read.option("lineSep", delimiter).text(paths)
    return raw.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("value"),
    )


def read_stopwords(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stop-list files as `list_name, word`, one row per distinct line of a file.

    Lines end at a newline and are taken verbatim: not trimmed, not lower-cased
    and with their carriage returns; an empty line is the empty word.
    `list_name` is the file's base name.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(F.col("_metadata.file_name").alias("list_name"), F.col("value").alias("word")).distinct()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `wiki_dump` table: one record per row, keyed by `record_id`."""
    return read_table(spark, tables_dir, "wiki_dump")


def stop_list(spark: SparkSession, tables_dir: str, list_name: str = "short") -> DataFrame:
    """The words of one list of the `stop_entries` table, verbatim."""
    entries = read_table(spark, tables_dir, "stop_entries")
    return entries.where(F.col("list_name") == list_name).select("word")
