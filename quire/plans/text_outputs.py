"""Sharded text outputs of the dump's index, written and read back.

Both jobs write into a fresh folder under the session's shared checkpoint
folder and return the lines they wrote, so their result can be checked like
any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import documents as D
from quire.operators import postings as P
from quire.plans.common import analysed_dump
from quire.sources import text_sinks as S
from quire.workspace import fresh_dir

POSTING_SHARDS = 8


def write_doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dump's `name<TAB>length` lines, then return them: `line`."""
    lengths = D.doc_lengths(analysed_dump(spark, tables_dir))
    path = f"{fresh_dir(spark, 'lengths')}/{S.LENGTHS_DIR}"
    S.write_doc_lengths(lengths, path)
    return S.read_lines(spark, path).select("line")


def write_postings(spark: SparkSession, tables_dir: str, shards: int = POSTING_SHARDS) -> DataFrame:
    """Write the dump's posting lines in `shards` files, then return `line, shard`."""
    tf = P.term_frequencies(analysed_dump(spark, tables_dir), ["record_id", "doc_name"])
    path = f"{fresh_dir(spark, 'postings')}/{S.POSTINGS_DIR}"
    S.write_postings(tf, path, shards)
    return S.read_sharded_lines(spark, path)
