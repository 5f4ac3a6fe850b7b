"""Jobs over the `wiki_dump` and `stop_entries` tables.

Each function takes a session and the folder holding the tables as
`<name>.parquet` and returns a lazy DataFrame. Term statistics come from
per-record term vectors, so the only shuffles are the aggregations by term,
name or file that each report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import documents as D
from quire.operators import postings as P
from quire.operators import timestamps as TS
from quire.operators.stemming import stem_tokens as stem_vocabulary
from quire.plans.common import analysed_dump, spread
from quire.plans.sql_text import fragment, with_ctes
from quire.sources.corpus import dump_records, read_table, stop_list

LOOKUP_TERMS = ["mai", "refer", "run", "zzzq"]


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's lower-cased name and raw body."""
    return D.parse_documents(dump_records(spark, tables_dir)).select("record_id", "doc_name", "body")


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a body, with the reason."""
    return D.malformed_records(dump_records(spark, tables_dir)).select("record_id", "value", "reason")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's body reduced to lower-case ASCII letters and spaces."""
    docs = D.clean_text(D.parse_documents(dump_records(spark, tables_dir)))
    return docs.select("record_id", "cleaned")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's words, in order, repeats kept."""
    docs = D.tokenize(D.clean_text(D.parse_documents(dump_records(spark, tables_dir))))
    return docs.select("record_id", "tokens")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's tokens without the short stop list's words."""
    return analysed_dump(spark, tables_dir).select("record_id", "kept")


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens of every record, zero included."""
    return D.doc_lengths(analysed_dump(spark, tables_dir)).select("record_id", "doc_name", "doc_length")


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct kept token of the dump with its stem."""
    return stem_vocabulary(analysed_dump(spark, tables_dir))


def term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's terms with their counts, sorted by term."""
    return P.term_vectors(analysed_dump(spark, tables_dir)).select("record_id", "doc_name", "terms")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stemmed term occurs in each record."""
    return P.term_frequencies(analysed_dump(spark, tables_dir), ["record_id", "doc_name"])


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One posting list per term, most frequent records first."""
    return P.inverted_index(P.by_term(term_frequencies(spark, tables_dir)))


def postings_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting list in the index's text line format."""
    return P.format_postings(inverted_index(spark, tables_dir))


def ranked_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat postings with each record's rank in its term's list."""
    ranked = P.ranked_postings(term_frequencies(spark, tables_dir))
    return ranked.select("term", "record_id", "doc_name", "tf", "rank")


def postings_for_terms(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Ranked postings of a few terms, ranked over each term's whole list.

    The filter is applied before ranking, so only the wanted terms' postings
    are sorted.
    """
    wanted = list(terms if terms is not None else LOOKUP_TERMS)
    tf = term_frequencies(spark, tables_dir).where(F.col("term").isin(wanted))
    return P.ranked_postings(tf).select("term", "record_id", "doc_name", "tf", "rank")


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: records holding it and its total count."""
    return P.term_document_frequency(term_frequencies(spark, tables_dir))


def term_document_frequency_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file and term: records of that file holding the term, and its total count.

    Lets two dumps be compared term by term. Term frequencies carry the file
    from their record, so this is one partially aggregated exchange.
    """
    tf = P.term_frequencies(analysed_dump(spark, tables_dir), ["record_id", "dump_file"])
    return tf.groupBy("dump_file", "term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").cast("bigint").alias("coll_freq")
    )


def hot_terms(spark: SparkSession, tables_dir: str, share: float = 0.1) -> DataFrame:
    """Terms held by more than `share` of all records: `term, doc_freq, share`.

    These are the posting lists that dominate one task in the per-term jobs,
    so this report tells a team where the index is skewed. The record count
    is one scalar subquery over the table's rows, with no text work.
    """
    records = dump_records(spark, tables_dir).agg(F.count(F.lit(1))).scalar()
    counts = term_document_frequency(spark, tables_dir)
    rate = F.col("doc_freq") / F.greatest(records, F.lit(1))
    return counts.where(rate > share).select("term", "doc_freq", rate.cast("double").alias("share"))


def longest_posting_lists(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The `k` terms held by the most records, ranked.

    The top `k` are taken per partition and merged, so no exchange moves more
    than `k` rows per partition.
    """
    top = term_document_frequency(spark, tables_dir).orderBy(F.col("doc_freq").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("doc_freq").desc(), F.col("term"))
    return top.select("term", "doc_freq", F.row_number().over(w).cast("int").alias("rank"))


def stem_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms reached from two or more distinct kept tokens."""
    stems = stem_tokens(spark, tables_dir)
    grouped = stems.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.sort_array(F.collect_list("token")).alias("tokens")
    )
    return grouped.where(F.col("n_tokens") >= 2)


def stopword_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stop list, how many of the dump's tokens it removes.

    One pass over the tokens counts each distinct word, partially within every
    task first. Only these counts look up the lists holding the word (one join
    with the stop entries grouped by word, broadcast when their counted size is
    within `BROADCAST_STOP_WORDS`) and add up toward the total (a null key) and
    toward each of those lists. The total is read back from that same
    aggregate as a scalar subquery.
    """
    docs = spread(dump_records(spark, tables_dir))
    tokens = D.tokenize(D.clean_text(D.parse_documents(docs))).select("tokens")
    entries = read_table(spark, tables_dir, "stop_entries").select("list_name", "word").distinct()
    bounded = entries.limit(D.BROADCAST_STOP_WORDS + 1).count() <= D.BROADCAST_STOP_WORDS
    lists_by_word = entries.groupBy("word").agg(F.collect_set("list_name").alias("lists"))
    keys = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("lists", F.array().cast("array<string>")))
    counts = (
        tokens.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(lists_by_word) if bounded else lists_by_word, "word", "left")
        .select(F.explode(keys).alias("list_name"), "n")
        .groupBy("list_name")
        .agg(F.sum("n").alias("n"))
    )
    total = counts.where(F.col("list_name").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    lists = entries.select("list_name").distinct()
    per_list = lists.join(counts.where(F.col("list_name").isNotNull()), "list_name", "left").select(
        "list_name", total.alias("tokens"), F.coalesce("n", F.lit(0)).cast("bigint").alias("removed")
    )
    share = F.when(F.col("tokens") > 0, F.col("removed") / F.col("tokens")).otherwise(F.lit(0.0))
    return per_list.select("list_name", "tokens", "removed", share.cast("double").alias("share"))


def malformed_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records counted per dump file and reason."""
    bad = D.malformed_records(dump_records(spark, tables_dir))
    return bad.groupBy("dump_file", "reason").agg(F.count(F.lit(1)).alias("n_records"))


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by two or more records, with their combined length."""
    lengths = D.doc_lengths(analysed_dump(spark, tables_dir))
    grouped = lengths.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("doc_length").cast("bigint").alias("total_length")
    )
    return grouped.where(F.col("n_records") >= 2)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, total and rounded mean length of the dump."""
    return P.corpus_stats(D.doc_lengths(analysed_dump(spark, tables_dir)))


def corpus_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus statistics of each dump file."""
    stats = P.corpus_stats(D.doc_lengths(analysed_dump(spark, tables_dir)), by=["dump_file"])
    return stats.select("dump_file", "num_docs", "total_length", "avg_doc_length")


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct terms (relative error `rsd`).

    Sketches are built per partition and merged, so the estimate costs one
    pass and a tiny exchange whatever the vocabulary size.
    """
    tf = term_frequencies(spark, tables_dir)
    return tf.agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms"))


def doc_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of document length.

    The rank error is at most 1/`accuracy` of the record count; each value
    is a length present in the data.
    """
    lengths = D.doc_lengths(analysed_dump(spark, tables_dir))
    q = F.percentile_approx("doc_length", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's epoch-millisecond touch time as UTC ISO 8601 text."""
    rows = dump_records(spark, tables_dir).select("record_id", "touched_ms")
    return TS.format_timestamps(rows, "touched_ms")


def dump_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short stop list of the tables."""
    return stop_list(spark, tables_dir, "short")


# Reference SQL for DuckDB over the tables registered as views under their
# names. Each states what the job of the same name returns.

_ANALYSIS = fragment("quire.plans", "dump_analysis")
_VOCAB = "vocab AS (SELECT DISTINCT unnest(kept) AS token FROM analysed)"
_STEMS = fragment("quire.functions", "porter_stem")
_POSTINGS = fragment("quire.plans", "dump_postings")
_TERMS = [_ANALYSIS, _VOCAB, _STEMS, _POSTINGS]


def _dump_sql(select: str, ctes: list[str] | None = None) -> str:
    return with_ctes(ctes if ctes is not None else _TERMS, select)


_NO_VOCAB = [_ANALYSIS]

PARSE_DOCUMENTS_SQL = _dump_sql("SELECT record_id, doc_name, body FROM parsed", _NO_VOCAB)

MALFORMED_RECORDS_SQL = r"""
SELECT record_id, value,
       CASE WHEN regexp_full_match(value, '(\]\])+') THEN 'delimiters_only' ELSE 'no_body' END AS reason
FROM wiki_dump
WHERE strpos(value, ']]') = 0 OR regexp_full_match(substr(value, strpos(value, ']]') + 2), '(\]\])*')
"""

CLEAN_TEXT_SQL = _dump_sql("SELECT record_id, cleaned FROM cleaned", _NO_VOCAB)

TOKENIZE_SQL = _dump_sql("SELECT record_id, tokens FROM tokenized", _NO_VOCAB)

REMOVE_STOPWORDS_SQL = _dump_sql("SELECT record_id, kept FROM analysed", _NO_VOCAB)

DOC_LENGTHS_SQL = _dump_sql("SELECT record_id, doc_name, doc_length FROM lengths")

STEM_TOKENS_SQL = _dump_sql("SELECT token, term FROM stems")

TERM_FREQUENCIES_SQL = _dump_sql("SELECT record_id, doc_name, term, tf FROM tf")

TERM_VECTORS_SQL = _dump_sql("""
SELECT a.record_id, a.doc_name,
       coalesce(list({'term': t.term, 'tf': t.tf} ORDER BY t.term) FILTER (WHERE t.term IS NOT NULL), []) AS terms
FROM analysed a LEFT JOIN tf t USING (record_id)
GROUP BY a.record_id, a.doc_name
""")

INVERTED_INDEX_SQL = _dump_sql("""
SELECT term, list({'doc_name': doc_name, 'tf': tf} ORDER BY tf DESC, doc_name) AS postings
FROM tf GROUP BY term
""")

POSTINGS_TEXT_SQL = _dump_sql("""
SELECT term, '| ' || string_agg(doc_name || ':' || tf::VARCHAR || ', ', '' ORDER BY tf DESC, doc_name) AS postings_text
FROM tf GROUP BY term
""")

RANKED_POSTINGS_SQL = _dump_sql("""
SELECT term, record_id, doc_name, tf,
       row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_name, record_id)::BIGINT AS rank
FROM tf
""")

POSTINGS_FOR_TERMS_SQL = _dump_sql("""
SELECT * FROM (
  SELECT term, record_id, doc_name, tf,
         row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_name, record_id)::BIGINT AS rank
  FROM tf)
WHERE term IN ('mai', 'refer', 'run', 'zzzq')
""")

TERM_DOCUMENT_FREQUENCY_SQL = _dump_sql("""
SELECT term, count(*)::BIGINT AS doc_freq, sum(tf)::BIGINT AS coll_freq FROM tf GROUP BY term
""")

LONGEST_POSTING_LISTS_SQL = _dump_sql("""
SELECT term, doc_freq, rank FROM (
  SELECT term, doc_freq, row_number() OVER (ORDER BY doc_freq DESC, term)::INTEGER AS rank
  FROM (SELECT term, count(*)::BIGINT AS doc_freq FROM tf GROUP BY term))
WHERE rank <= 20
""")

STEM_COLLISIONS_SQL = _dump_sql("""
SELECT term, count(*)::BIGINT AS n_tokens, list(token ORDER BY token) AS tokens
FROM stems GROUP BY term HAVING count(*) >= 2
""")

STOPWORD_SHARE_SQL = _dump_sql("""
SELECT list_name, tokens, removed, CASE WHEN tokens > 0 THEN removed / tokens ELSE 0 END::DOUBLE AS share
FROM (
  SELECT l.list_name,
         (SELECT coalesce(sum(len(tokens)), 0) FROM tokenized)::BIGINT AS tokens,
         count(t.token)::BIGINT AS removed
  FROM (SELECT DISTINCT list_name FROM stop_entries) l
  LEFT JOIN (SELECT DISTINCT list_name, word FROM stop_entries) w ON w.list_name = l.list_name
  LEFT JOIN (SELECT unnest(tokens) AS token FROM tokenized) t ON t.token = w.word
  GROUP BY l.list_name)
""", _NO_VOCAB)

MALFORMED_BY_FILE_SQL = r"""
SELECT dump_file,
       CASE WHEN regexp_full_match(value, '(\]\])+') THEN 'delimiters_only' ELSE 'no_body' END AS reason,
       count(*)::BIGINT AS n_records
FROM wiki_dump
WHERE strpos(value, ']]') = 0 OR regexp_full_match(substr(value, strpos(value, ']]') + 2), '(\]\])*')
GROUP BY ALL
"""

DUPLICATE_NAMES_SQL = _dump_sql("""
SELECT doc_name, count(*)::BIGINT AS n_records, sum(doc_length)::BIGINT AS total_length
FROM lengths GROUP BY doc_name HAVING count(*) >= 2
""")

_STATS = """
count(*)::BIGINT AS num_docs,
coalesce(sum(doc_length), 0)::BIGINT AS total_length,
CASE WHEN count(*) = 0 THEN 0 ELSE (2 * sum(doc_length) + count(*)) // (2 * count(*)) END::BIGINT AS avg_doc_length
"""

CORPUS_STATS_SQL = _dump_sql(f"SELECT {_STATS} FROM lengths")

CORPUS_STATS_BY_FILE_SQL = _dump_sql(f"SELECT dump_file, {_STATS} FROM lengths GROUP BY dump_file")

# Exact values that the estimates of approx_distinct_terms and
# doc_length_quantiles are checked against, within their stated error.
DISTINCT_TERMS_SQL = _dump_sql("SELECT count(DISTINCT term)::DOUBLE AS n_terms FROM tf")

SORTED_LENGTHS_SQL = _dump_sql("SELECT doc_length FROM lengths ORDER BY doc_length")

FORMAT_TIMESTAMPS_SQL = """
SELECT record_id, touched_ms, strftime(epoch_ms(touched_ms), '%Y-%m-%dT%H:%M:%SZ') AS iso FROM wiki_dump
"""

# Results of the file round trips, stated over the tables they were built from.
DUMP_FILE_VALUES_SQL = "SELECT dump_file, value FROM wiki_dump"

STOP_LIST_WORDS_SQL = "SELECT DISTINCT list_name, word FROM stop_entries"

LENGTH_LINES_SQL = _dump_sql("SELECT doc_name || chr(9) || doc_length::VARCHAR AS line FROM lengths")

TERM_DOCUMENT_FREQUENCY_BY_FILE_SQL = _dump_sql("""
SELECT a.dump_file, t.term, count(*)::BIGINT AS doc_freq, sum(t.tf)::BIGINT AS coll_freq
FROM tf t JOIN analysed a USING (record_id) GROUP BY a.dump_file, t.term
""")

HOT_TERMS_SQL = _dump_sql("""
SELECT term, doc_freq, doc_freq / (SELECT count(*) FROM analysed)::DOUBLE AS share
FROM (SELECT term, count(*)::BIGINT AS doc_freq FROM tf GROUP BY term)
WHERE doc_freq / (SELECT count(*) FROM analysed)::DOUBLE > 0.1
""")
