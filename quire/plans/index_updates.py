"""A stored index kept up to date with changes, without indexing or writing unchanged records again.

An index folder holds the tables `postings` (record_id, doc_name, term, tf),
`lengths` (record_id, doc_name, doc_length) and `statistics`, in numbered
versions. A version is whole, or it holds the changed records alone and lists
their ids in a table `changed`; a read takes every record from the newest
version that lists it. The statistics are written last and complete a version,
so readers never see half of one, and one that failed is passed over. Nothing
is overwritten or removed. One job at a time may write to an index.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import postings as P
from quire.plans.indexing_job import analysed_documents
from quire.workspace import numbered

WHOLE_EVERY = 10  # updates after which the index is written whole again, so that reads stay cheap


def _versions(spark: SparkSession, index: str) -> list[int]:
    """The newest whole version and the updates after it."""
    complete = numbered(spark, f"{index}/statistics", "version")
    updates = set(numbered(spark, f"{index}/changed", "version"))
    whole = max((v for v in complete if v not in updates), default=0)
    return [v for v in complete if v >= whole]


def _read(spark: SparkSession, index: str, table: str, versions: list[int]) -> DataFrame:
    """The current rows of a table, from a whole version and the updates after it."""
    read = lambda name, chosen: spark.read.option("basePath", f"{index}/{name}").parquet(*[f"{index}/{name}/version={v}" for v in chosen])
    rows, (whole, *updates) = read(table, versions), versions
    if updates:
        newest = read("changed", updates).groupBy("record_id").agg(F.max("version").alias("newest"))
        rows = rows.join(newest, "record_id", "left").where(F.col("version") >= F.coalesce("newest", F.lit(whole))).drop("newest")
    return rows.drop("version")


def _write(spark: SparkSession, index: str, tables: dict[str, DataFrame], earlier: list[int]) -> None:
    """Add a version that builds on `earlier` ones, or a whole one if there are none."""
    version = max(numbered(spark, f"{index}/postings", "version", complete=False), default=-1) + 1
    for name, rows in tables.items():
        rows.write.parquet(f"{index}/{name}/version={version}")
    lengths = _read(spark, index, "lengths", [*earlier, version])
    P.corpus_stats(lengths).write.parquet(f"{index}/statistics/version={version}")


def _tables(docs: DataFrame) -> dict[str, DataFrame]:
    return {
        "postings": P.term_frequencies_from_vectors(docs, ["record_id", "doc_name"]),
        "lengths": docs.select("record_id", "doc_name", "doc_length"),
    }


def is_stored(spark: SparkSession, index: str) -> bool:
    """Whether the folder `index` holds a complete index."""
    return bool(_versions(spark, index))


def read_index(spark: SparkSession, index: str, table: str = "postings") -> DataFrame:
    """The current `postings`, `lengths` or `statistics` of a stored index."""
    versions = _versions(spark, index)
    return _read(spark, index, table, versions[-1:] if table == "statistics" else versions)


def store_index(records: DataFrame, stopwords: DataFrame, index: str) -> None:
    """Index `records(record_id, dump_file, value)` into the folder `index`."""
    docs = analysed_documents(records, stopwords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(records.sparkSession, index, _tables(docs), [])
    finally:
        docs.unpersist()


def update_index(spark: SparkSession, index: str, written: DataFrame, deleted: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Apply changes to the index in the folder `index` and return its current postings.

    `written` holds the added and changed records, the only ones whose text is
    analysed; `deleted` holds the `record_id` of deleted ones. All former
    entries of these ids are void, so applying the same changes again alters
    nothing.
    """
    return replace_records(spark, index, analysed_documents(written, stopwords), deleted)


def replace_records(
    spark: SparkSession, index: str, docs: DataFrame, deleted: DataFrame | None = None, whole_every: int = WHOLE_EVERY
) -> DataFrame:
    """`update_index` with records analysed before: `docs(record_id, doc_name, doc_length, terms)`.

    Only they are written, and every `whole_every` updates the whole index.
    The statistics take one pass over the lengths.
    """
    versions = _versions(spark, index)
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = docs.select("record_id")
        changed = changed if deleted is None else changed.unionByName(deleted.select("record_id"))
        _write(spark, index, _tables(docs) | {"changed": changed.distinct()}, versions)
    finally:
        docs.unpersist()
    if len(versions) >= whole_every:
        _write(spark, index, {name: read_index(spark, index, name) for name in ("postings", "lengths")}, [])
    return read_index(spark, index)


def compare_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """The postings that differ between two indexes: `record_id, term, change, doc_name, old_tf, new_tf`.

    Both hold `record_id, doc_name, term, tf`. `change` is `added` for a
    posting of the new index alone, `removed` for one of the old, and
    `changed` if its count or name differs; `doc_name` is the newer one.
    Applying all rows to the old postings gives the new ones.
    """
    sides = [side.select("record_id", "term", F.struct("doc_name", "tf").alias(name)) for side, name in ((old, "old"), (new, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = sides[0].join(sides[1], ["record_id", "term"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(
        "record_id", "term", change.alias("change"), F.coalesce("new.doc_name", "old.doc_name").alias("doc_name"),
        F.col("old.tf").alias("old_tf"), F.col("new.tf").alias("new_tf"),
    )
