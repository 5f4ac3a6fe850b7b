"""The whole indexing job: corpus and stop list in, lengths, postings and statistics out.

One scan of the corpus feeds every output. The analysed documents (name,
length and term vector per record, and the text of malformed ones) are
persisted once; each output is a separate write from them, and the corpus
statistics are an aggregate over them.

Each output part is written into a fresh attempt folder and renamed into
place when complete. A rerun with `resume=True` keeps the parts that were
completed and writes only the missing ones, so a job stopped part way through
its writes can be finished without redoing or duplicating work.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import malformed_reason
from quire.operators import documents as D
from quire.operators import postings as P
from quire.sources import text_sinks as S
from quire.plans.common import spread
from quire.sources.corpus import dump_records, read_corpus, read_stopwords, stop_list
from quire.workspace import exists, fresh_dir, hadoop_path

log = logging.getLogger(__name__)

MALFORMED_DIR = "MalformedRecords"
STATS_DIR = "Statistics"
_ATTEMPTS = "_attempts"
_STATS_SCHEMA = "num_docs bigint, total_length bigint, avg_doc_length bigint"


class StopAfter(Exception):
    """Raised by a job asked to stop after a given part (to rehearse a resume)."""


def analysed_documents(records: DataFrame, stopwords: DataFrame) -> DataFrame:
    """`record_id, dump_file, doc_name, doc_length, terms, reason, malformed` of every record.

    `reason` is null for well-formed records and names the defect of the
    others, which still count as empty documents; `malformed` is their text.
    """
    records = records.withColumn("reason", malformed_reason("value"))
    records = records.withColumn("malformed", F.when(F.col("reason").isNotNull(), F.col("value")))
    docs = P.term_vectors(D.doc_lengths(D.analyse(records, stopwords)))
    return docs.select("record_id", "dump_file", "doc_name", "doc_length", "terms", "reason", "malformed")


def _malformed(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("reason").isNotNull()).select("dump_file", F.col("malformed").alias("value"), "reason")


def _stats(docs: DataFrame) -> tuple[int, int, int]:
    row = docs.agg(*P.stats_columns()).first()
    return _stats_row(row["num_docs"], row["total_length"])


def _commit(spark: SparkSession, output: str, part: str, write) -> None:
    """Write a part into a fresh attempt folder, then rename it to `output/part`."""
    attempt = f"{output}/{_ATTEMPTS}/{uuid.uuid4().hex[:12]}/{part}"
    write(attempt)
    fs, src = hadoop_path(spark, attempt)
    _, dst = hadoop_path(spark, f"{output}/{part}")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {attempt} to {output}/{part}")
    fs.delete(src.getParent(), False)


def _stats_row(num_docs: int, total_length: int) -> tuple[int, int, int]:
    mean = (2 * total_length + num_docs) // (2 * num_docs) if num_docs else 0
    return int(num_docs), int(total_length), int(mean)


def _stats_from_lines(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Statistics recomputed from committed length lines (`name<TAB>length`)."""
    lengths = S.read_lines(spark, path).select(
        F.element_at(F.split("line", "\t"), -1).cast("bigint").alias("doc_length")
    )
    return _stats(lengths)


def build_index(
    spark: SparkSession,
    corpus: str | list[str],
    stopwords: str | list[str],
    output: str,
    shards: int | None = None,
    resume: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Index text files of `[[Title]] body` records into `output`.

    Writes `DocumentFrequencies` (`name<TAB>length` lines, sharded and sorted
    by name), `TermFrequencies` (`term<TAB>| name:tf, ...` lines, sharded and
    sorted by term; exactly `shards` files when given), `MalformedRecords`
    (JSON lines of records without a body, which still count as empty
    documents) and `Statistics`. Returns one row `num_docs, total_length,
    avg_doc_length`.

    Fails before writing anything if `output` exists, unless `resume` is set;
    then completed parts are kept and the others are written.
    `stop_after` names a part after which the job stops with `StopAfter`.
    """
    if exists(spark, output) and not resume:
        raise FileExistsError(f"output folder already exists: {output}")

    def done(part: str) -> bool:
        return exists(spark, f"{output}/{part}")

    def checkpoint(part: str) -> None:
        if stop_after == part:
            raise StopAfter(part)

    records = read_corpus(spark, corpus)
    stop = read_stopwords(spark, stopwords).select("word")
    docs = analysed_documents(records, stop).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not done(MALFORMED_DIR):
            _commit(spark, output, MALFORMED_DIR, lambda p: _malformed(docs).write.json(p))
            log.info("malformed records reported under %s/%s", output, MALFORMED_DIR)
        checkpoint(MALFORMED_DIR)

        stats = None
        if not done(S.LENGTHS_DIR):
            _commit(spark, output, S.LENGTHS_DIR, lambda p: S.write_doc_lengths(docs, p, shards))
            stats = _stats(docs)
        checkpoint(S.LENGTHS_DIR)

        if not done(S.POSTINGS_DIR):
            tf = P.term_frequencies_from_vectors(docs, ["doc_name"])
            _commit(spark, output, S.POSTINGS_DIR, lambda p: S.write_postings(tf, p, shards))
        checkpoint(S.POSTINGS_DIR)
    finally:
        docs.unpersist()

    if done(STATS_DIR):
        row = spark.read.schema(_STATS_SCHEMA).json(f"{output}/{STATS_DIR}").first()
        stats = (row["num_docs"], row["total_length"], row["avg_doc_length"])
    else:
        if stats is None:
            stats = _stats_from_lines(spark, f"{output}/{S.LENGTHS_DIR}")
        frame = spark.createDataFrame([stats], _STATS_SCHEMA)
        _commit(spark, output, STATS_DIR, lambda p: frame.coalesce(1).write.json(p))
    return spark.createDataFrame([stats], _STATS_SCHEMA)


def build_index_tables(
    spark: SparkSession,
    records: DataFrame,
    stopwords: DataFrame,
    lengths_table: str = "doc_lengths",
    index_table: str = "inverted_index",
    malformed_table: str = "malformed_records",
) -> DataFrame:
    """Index a table of records into catalog tables; return the statistics row.

    `records` needs `record_id`, `dump_file` and `value`; `stopwords` needs
    `word`. The lengths table gets `record_id, doc_name, doc_length`, the
    index table `term, postings` and the malformed table the `dump_file,
    value, reason` of records without a body. Fails before writing if any of
    the tables exists.
    """
    for table in (lengths_table, index_table, malformed_table):
        if spark.catalog.tableExists(table):
            raise FileExistsError(f"table already exists: {table}")
    docs = analysed_documents(records, stopwords).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _malformed(docs).write.mode("errorifexists").saveAsTable(malformed_table)
        lengths = docs.select("record_id", "doc_name", "doc_length")
        lengths.write.mode("errorifexists").saveAsTable(lengths_table)
        index = P.inverted_index(P.by_term(P.term_frequencies_from_vectors(docs, ["doc_name"])))
        index.write.mode("errorifexists").saveAsTable(index_table)
        return spark.createDataFrame([_stats(docs)], _STATS_SCHEMA)
    finally:
        docs.unpersist()


def index_dump_into_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index `wiki_dump` into tables of a new database (see `build_index_tables`).

    The database is created under the session's shared checkpoint folder, so
    every run writes fresh tables.
    """
    database = f"quire_index_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_dir(spark, database)}'")
    records = spread(dump_records(spark, tables_dir))
    return build_index_tables(
        spark,
        records,
        stop_list(spark, tables_dir),
        f"{database}.doc_lengths",
        f"{database}.inverted_index",
        f"{database}.malformed_records",
    )
