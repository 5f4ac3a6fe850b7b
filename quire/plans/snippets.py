"""Jobs over the `snippets` table of short free texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import postings as P
from quire.operators.documents import analyse_text
from quire.operators.stemming import stemmed_text
from quire.plans.common import spread
from quire.plans.sql_text import fragment, with_ctes
from quire.sources.corpus import read_table, stop_list


def snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The `snippets` table."""
    return read_table(spark, tables_dir, "snippets")


def stem_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snippet with every letter run lower-cased and stemmed, all else kept."""
    rows = spread(snippets(spark, tables_dir))
    return rows.select("snippet_id", stemmed_text("body").alias("stemmed"))


def snippet_postings_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snippets indexed as documents named by their id: one rendered list per term."""
    rows = spread(snippets(spark, tables_dir)).select(
        F.col("snippet_id").cast("string").alias("doc_name"), "snippet_id", "body"
    )
    kept = analyse_text(rows, stop_list(spark, tables_dir), text="body")
    tf = P.term_frequencies(kept, ["snippet_id", "doc_name"])
    return P.format_postings(P.inverted_index(P.by_term(tf)))


# Reference SQL for DuckDB over the tables registered as views under their names.

STEM_TEXT_SQL = with_ctes(
    [
        "texts AS (SELECT snippet_id, coalesce(body, '') AS body FROM snippets)",
        """runs AS (
          SELECT snippet_id, unnest(r) AS run, unnest(generate_series(1, len(r))) AS pos
          FROM (SELECT snippet_id, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]+') AS r FROM texts)
        )""",
        "vocab AS (SELECT DISTINCT lower(run) AS token FROM runs WHERE regexp_matches(run, '^[A-Za-z]'))",
        fragment("quire.functions", "porter_stem"),
    ],
    """SELECT t.snippet_id,
          coalesce(string_agg(coalesce(s.term, r.run), '' ORDER BY r.pos), '') AS stemmed
       FROM texts t
       LEFT JOIN runs r USING (snippet_id)
       LEFT JOIN stems s ON regexp_matches(r.run, '^[A-Za-z]') AND s.token = lower(r.run)
       GROUP BY t.snippet_id""",
)

SNIPPET_POSTINGS_TEXT_SQL = with_ctes(
    [
        "texts AS (SELECT snippet_id AS doc_key, snippet_id::VARCHAR AS doc_name, body FROM snippets)",
        fragment("quire.plans", "text_analysis"),
        "vocab AS (SELECT DISTINCT unnest(kept) AS token FROM t_kept)",
        fragment("quire.functions", "porter_stem"),
        fragment("quire.plans", "text_postings"),
    ],
    """SELECT term, '| ' || string_agg(doc_name || ':' || tf::VARCHAR || ', ', '' ORDER BY tf DESC, doc_name)
       AS postings_text FROM t_tf GROUP BY term""",
)
