"""Structured Streaming versions of the dump and edit-log jobs.

Records arrive as files in a table folder (or any streaming source with the
same columns). Each job keeps its progress in a checkpoint folder on shared
storage. A micro-batch is analysed like a table, with a stop list of any
length, and written into a folder named after its batch id, so a batch
replayed after a failure overwrites its own output instead of adding to it. A
restart from the same checkpoint neither loses nor repeats input.

Running counts add up: each micro-batch writes its own counts, and every few
batches the sums so far are written as a base. A read takes the newest
complete base and the micro-batches after it, never the whole history.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.operators import documents as D
from quire.operators import postings as P
from quire.operators.timestamps import parse_timestamps
from quire.plans.dump import PARSE_DOCUMENTS_SQL
from quire.plans.index_updates import is_stored, read_index, replace_records, store_index
from quire.plans.revisions import TIMES_CTE
from quire.plans.sql_text import fragment, with_ctes
from quire.sources.corpus import dump_records, read_table, stop_list
from quire.workspace import fresh_dir, hadoop_path, numbered

_STATS_SCHEMA = "num_docs bigint, total_length bigint, avg_doc_length bigint"


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table `name` as they appear, oldest first.

    A table stored as a folder is watched as a folder; a single file is read
    through a glob that matches its name alone, since a stream source needs a
    folder or a glob. A file counts as new however old it is.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema: StructType = read_table(spark, tables_dir, name).schema
    fs, p = hadoop_path(spark, path)
    source = path if fs.getFileStatus(p).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_append(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder until all available input is processed."""
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand each micro-batch and its id to `write` until all available input is processed."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def since_base(spark: SparkSession, work: str, upto: int | None = None) -> DataFrame | None:
    """The rows of the newest base before batch `upto` and of the changes after it, with their `batch_id`.

    Only these folders are read. The result is None if nothing was written.
    """
    bases = [b for b in numbered(spark, f"{work}/base", "batch_id") if upto is None or b < upto]
    changes = [b for b in numbered(spark, f"{work}/changes", "batch_id") if b > max(bases, default=-1) and (upto is None or b <= upto)]
    parts = [("base", bases[-1:]), ("changes", changes)]
    read = [
        spark.read.option("basePath", f"{work}/{part}").parquet(*[f"{work}/{part}/batch_id={b}" for b in batches])
        for part, batches in parts
        if batches
    ]
    return reduce(DataFrame.unionByName, read) if read else None


def sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of all columns but `keys` and `batch_id`, for each key."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])


def keep_current(
    spark: SparkSession,
    work: str,
    keys: list[str],
    change: Callable[[DataFrame], DataFrame],
    compact_every: int,
) -> Callable[[DataFrame, int], None]:
    """A writer for `run_batches`: what `change` makes of a micro-batch goes to `work/changes`.

    Every `compact_every` batches the sums of all rows so far become
    a new base in `work/base`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            sums(since_base(spark, work, upto=batch_id), keys).write.mode("overwrite").parquet(f"{work}/base/batch_id={batch_id}")

    return write


def doc_lengths_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Document lengths computed as dump records arrive, added to a table.

    Returns the table's rows once all available input has been processed.
    """
    work = work_dir or fresh_dir(spark, "doc-lengths-stream")
    stop = stop_list(spark, tables_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        lengths = D.doc_lengths(D.analyse(batch, stop)).select("record_id", "doc_name", "doc_length")
        lengths.write.mode("overwrite").parquet(f"{work}/table/batch_id={batch_id}")

    run_batches(table_stream(spark, tables_dir, "wiki_dump"), write, f"{work}/checkpoint")
    if not numbered(spark, f"{work}/table", "batch_id"):
        return spark.createDataFrame([], "record_id bigint, doc_name string, doc_length bigint")
    return spark.read.parquet(f"{work}/table").drop("batch_id")


def corpus_stats_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None, compact_every: int = 10) -> DataFrame:
    """Running corpus statistics, one row kept up to date as dump records arrive.

    The result is `(0, 0, 0)` before any record has arrived.
    """
    work = work_dir or fresh_dir(spark, "corpus-stats-stream")
    stop = stop_list(spark, tables_dir)
    count = lambda batch: D.doc_lengths(D.analyse(batch, stop)).agg(*P.stats_columns())
    records = table_stream(spark, tables_dir, "wiki_dump")
    run_batches(records, keep_current(spark, work, [], count, compact_every), f"{work}/checkpoint")
    rows = since_base(spark, work)
    if rows is None:
        return spark.createDataFrame([(0, 0, 0)], _STATS_SCHEMA)
    return P.with_mean(sums(rows, []))


def term_document_frequency_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    compact_every: int = 10,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-term document and collection counts kept up to date as records arrive."""
    work = work_dir or fresh_dir(spark, "term-frequency-stream")
    stop = stop_list(spark, tables_dir)
    count = lambda batch: P.term_document_frequency(P.term_frequencies(D.analyse(batch, stop), ["record_id"]))
    records = table_stream(spark, tables_dir, "wiki_dump", max_files_per_trigger=files_per_trigger)
    run_batches(records, keep_current(spark, work, ["term"], count, compact_every), f"{work}/checkpoint")
    rows = since_base(spark, work)
    if rows is None:
        return spark.createDataFrame([], "term string, doc_freq bigint, coll_freq bigint")
    return sums(rows, ["term"]).select("term", "doc_freq", "coll_freq")


def newest_edits(edits: DataFrame, records: DataFrame) -> DataFrame:
    """For each of `records(record_id, doc_name, touched_ms)` edited since it was last touched, its latest edit.

    `edits` is a stream of the edit log. Of equal times the highest rev_id
    wins, so neither repeated nor late deliveries change the result. Edits
    without a readable time and of unknown records are ignored.
    """
    timed = parse_timestamps(edits, "stamped").where("epoch_ms is not null").select("record_id", "epoch_ms", "rev_id", "summary")
    newer = timed.join(records, "record_id").where("touched_ms is null or epoch_ms > touched_ms")
    last = newer.groupBy("record_id", "doc_name").agg(F.max(F.struct("epoch_ms", "rev_id", "summary")).alias("last"))
    return last.select("record_id", "doc_name", "last.summary")


def index_edits_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    compact_every: int = 10,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the dump's stored index up to date with edits, whose summary is the record's new text.

    The index of the whole dump is stored once, in `<work_dir>/index`. Each
    micro-batch analyses the records that got a newer text and adds them to
    the index as an update (see `index_updates`), which a replayed batch
    repeats without effect; every `compact_every` updates the index is written
    whole. Returns its postings.
    """
    work = work_dir or fresh_dir(spark, "index-edits-stream")
    records, stop, index = dump_records(spark, tables_dir), stop_list(spark, tables_dir), f"{work}/index"
    if not is_stored(spark, index):
        store_index(records, stop, index)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_records(spark, index, P.term_vectors(D.doc_lengths(D.analyse_text(batch, stop, "summary"))), whole_every=compact_every)

    edits = table_stream(spark, tables_dir, "revision_log", max_files_per_trigger=files_per_trigger)
    named = D.parse_documents(records).select("record_id", "doc_name", "touched_ms")
    run_batches(newest_edits(edits, named), write, f"{work}/checkpoint", mode="update")
    return read_index(spark, index)


def revision_epoch_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Edit-log timestamps parsed as batches of edits arrive, appended to a table.

    Delivered files are taken oldest first, `files_per_trigger` at a time, so
    a log delivered one file per batch is processed in batch order. Late and
    repeated rows are processed as they come: nothing is dropped, deduplicated
    or merged.
    """
    work = work_dir or fresh_dir(spark, "revision-epoch-stream")
    edits = table_stream(spark, tables_dir, "revision_log", max_files_per_trigger=files_per_trigger)
    parsed = parse_timestamps(edits, "stamped").select("rev_id", "stamped", "epoch_ms")
    run_append(parsed, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


# Reference SQL for DuckDB over the tables: the index that all edits together lead to.
INDEX_EDITS_STREAM_SQL = with_ctes(
    [
        TIMES_CTE,
        """
newest AS (
  SELECT e.record_id, e.summary FROM times e JOIN wiki_dump d ON e.record_id = d.record_id AND e.epoch_ms > coalesce(d.touched_ms, e.epoch_ms - 1)
  QUALIFY row_number() OVER (PARTITION BY e.record_id ORDER BY e.epoch_ms DESC, e.rev_id DESC) = 1
)
""",
        f"""
texts AS (
  SELECT p.record_id AS doc_key, p.doc_name, CASE WHEN n.record_id IS NULL THEN p.body ELSE n.summary END AS body
  FROM ({PARSE_DOCUMENTS_SQL}) p LEFT JOIN newest n ON n.record_id = p.record_id
)
""",
        fragment("quire.plans", "text_analysis"),
        "vocab AS (SELECT DISTINCT unnest(kept) AS token FROM t_kept)",
        fragment("quire.functions", "porter_stem"),
        fragment("quire.plans", "text_postings"),
    ],
    "SELECT doc_key AS record_id, doc_name, term, tf FROM t_tf",
)
