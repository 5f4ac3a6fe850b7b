"""Jobs over the `revision_log` edit table: timestamps and edit-summary terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.timestamps import epoch_ms_to_iso
from quire.operators import postings as P
from quire.operators import timestamps as TS
from quire.operators.documents import analyse_text
from quire.plans.common import spread
from quire.plans.sql_text import fragment, with_ctes
from quire.sources.corpus import dump_records, read_table, stop_list


def revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `revision_log` table, repeated deliveries included."""
    return read_table(spark, tables_dir, "revision_log")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edit's ISO 8601 time as epoch milliseconds, null where it does not parse."""
    parsed = TS.parse_timestamps(revisions(spark, tables_dir), "stamped")
    return parsed.select("rev_id", "stamped", "epoch_ms")


def revision_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edit's time rewritten as uniform UTC ISO 8601 text."""
    parsed = TS.parse_timestamps(revisions(spark, tables_dir), "stamped")
    return parsed.select("rev_id", "stamped", epoch_ms_to_iso("epoch_ms").alias("utc_iso"))


def revision_stamp_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits whose time text does not parse, set aside with their batch."""
    bad = TS.unparseable_timestamps(revisions(spark, tables_dir), "stamped")
    return bad.select("rev_id", "record_id", "stamped", "batch_no")


def summary_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stemmed term counts of each edit summary, one document per row.

    Term vectors are built inside each row, so identical repeated deliveries
    stay separate documents and give identical repeated rows.
    """
    rows = spread(revisions(spark, tables_dir)).select("rev_id", "summary")
    kept = analyse_text(rows, stop_list(spark, tables_dir), text="summary")
    return P.term_frequencies(kept, ["rev_id"])


def records_to_reindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records edited after their text was last touched, whose index entries are stale.

    Repeated deliveries of an edit count once and edits without a readable
    time are ignored. A record that was never touched is older than any edit.
    """
    edits = TS.parse_timestamps(revisions(spark, tables_dir), "stamped").where(F.col("epoch_ms").isNotNull())
    edits = edits.select("rev_id", "record_id", "epoch_ms").dropDuplicates(["rev_id"])
    records = dump_records(spark, tables_dir).select("record_id", "dump_file", "touched_ms")
    newer = F.col("touched_ms").isNull() | (F.col("epoch_ms") > F.col("touched_ms"))
    stale = edits.join(records, "record_id").where(newer).groupBy("record_id", "dump_file", "touched_ms")
    return stale.agg(F.max("epoch_ms").alias("last_edit_ms"), F.count("*").alias("n_edits"))


TIMES_CTE = r"""
times AS (
  SELECT *,
    CASE WHEN regexp_full_match(stamped, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
    THEN epoch_ms(try_strptime(substr(stamped, 1, 19), '%Y-%m-%dT%H:%M:%S'))
         - CASE WHEN substr(stamped, 20, 1) = 'Z' THEN 0
                ELSE (CASE WHEN substr(stamped, 20, 1) = '+' THEN 1 ELSE -1 END)
                     * (substr(stamped, 21, 2)::INTEGER * 60 + substr(stamped, 24, 2)::INTEGER) * 60000 END
    END::BIGINT AS epoch_ms
  FROM revision_log
)
"""

# Reference SQL for DuckDB over the tables registered as views under their names.

PARSE_TIMESTAMPS_SQL = with_ctes([TIMES_CTE], "SELECT rev_id, stamped, epoch_ms FROM times")

REVISION_TIMES_UTC_SQL = with_ctes(
    [TIMES_CTE], "SELECT rev_id, stamped, strftime(epoch_ms(epoch_ms), '%Y-%m-%dT%H:%M:%SZ') AS utc_iso FROM times"
)

REVISION_STAMP_ERRORS_SQL = with_ctes(
    [TIMES_CTE], "SELECT rev_id, record_id, stamped, batch_no FROM times WHERE epoch_ms IS NULL"
)

RECORDS_TO_REINDEX_SQL = with_ctes(
    [TIMES_CTE],
    """SELECT d.record_id, d.dump_file, d.touched_ms, max(e.epoch_ms) AS last_edit_ms, count(DISTINCT e.rev_id) AS n_edits
    FROM wiki_dump d JOIN times e ON e.record_id = d.record_id AND e.epoch_ms > coalesce(d.touched_ms, e.epoch_ms - 1)
    GROUP BY ALL""",
)

SUMMARY_TERM_FREQUENCIES_SQL = with_ctes(
    [
        "texts AS (SELECT row_number() OVER () AS doc_key, rev_id AS doc_name, summary AS body FROM revision_log)",
        fragment("quire.plans", "text_analysis"),
        "vocab AS (SELECT DISTINCT unnest(kept) AS token FROM t_kept)",
        fragment("quire.functions", "porter_stem"),
        fragment("quire.plans", "text_postings"),
    ],
    "SELECT doc_name AS rev_id, term, tf FROM t_tf",
)
