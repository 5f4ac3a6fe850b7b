"""Ways to read long posting lists in parts: blocks of bounded size, and pages of one list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import dump
from quire.workspace import fresh_dir

BLOCK_SIZE = 128

POSTING_BLOCKS_SQL = f"""
SELECT term, (rank - 1) // {BLOCK_SIZE} AS block_no,
       list(struct_pack(record_id, doc_name, tf) ORDER BY rank) AS postings
FROM ({dump.RANKED_POSTINGS_SQL}) GROUP BY ALL
"""

POSTINGS_PAGE_SQL = f"SELECT * FROM ({dump.RANKED_POSTINGS_SQL}) WHERE term = 'from' AND rank BETWEEN 41 AND 140"


def in_blocks(ranked: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Ranked postings as `term, block_no, postings`, at most `block_size` postings a row.

    A hot term's blocks are groups of their own and spread over all tasks.
    """
    block = F.floor((F.col("rank") - 1) / block_size).cast("bigint").alias("block_no")
    entries = F.sort_array(F.collect_list(F.struct("rank", "record_id", "doc_name", "tf")))
    blocks = ranked.groupBy("term", block).agg(entries.alias("entries"))
    entry = lambda e: F.struct(e["record_id"].alias("record_id"), e["doc_name"].alias("doc_name"), e["tf"].alias("tf"))
    return blocks.select("term", "block_no", F.transform("entries", entry).alias("postings"))


def store_postings(ranked: DataFrame, path: str) -> None:
    """Write ranked postings in order of term and rank, so that a reader can skip all but a page's row groups."""
    ranked.repartitionByRange("term", "rank").sortWithinPartitions("term", "rank").write.parquet(path)


def read_page(spark: SparkSession, path: str, term: str, first_rank: int, last_rank: int) -> DataFrame:
    """The stored postings of `term` with ranks from `first_rank` to `last_rank`."""
    return spark.read.parquet(path).where((F.col("term") == term) & F.col("rank").between(first_rank, last_rank))


def posting_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole index of `wiki_dump` as posting lists in blocks."""
    return in_blocks(dump.ranked_postings(spark, tables_dir))


def postings_page(
    spark: SparkSession, tables_dir: str, term: str = "from", first_rank: int = 41, last_rank: int = 140
) -> DataFrame:
    """Store all ranked postings of `wiki_dump` and read one page of a term's list."""
    path = fresh_dir(spark, "ranked-postings")
    store_postings(dump.ranked_postings(spark, tables_dir), path)
    return read_page(spark, path, term, first_rank, last_rank)
