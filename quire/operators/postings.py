"""Term vectors, term frequencies, posting lists and corpus statistics.

A record's term vector is computed inside its own row: its kept tokens are
stemmed, sorted and run-length counted with higher-order functions. Term
frequencies are therefore a plain `inline` of that vector and need no
shuffle, however a corpus is partitioned; the only shuffles are the per-term
aggregations. Counts aggregate partially on the map side first; posting lists,
which no partial step can shrink, are built once after a hash exchange on the
term.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.porter import porter_stem
from quire.workspace import checkpoint_dir

_EMPTY_VECTOR = "array<struct<term:string,tf:bigint>>"


def _bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate `fn` once on `value` through a lambda variable."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _run_lengths(sorted_terms: Column) -> Column:
    """`[(term, count)]` of a sorted array, one entry per distinct value."""

    def with_starts(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(
            F.sequence(F.lit(1), n),
            lambda i: F.when(i == 1, F.lit(True)).otherwise(F.element_at(s, i) != F.try_element_at(s, i - 1)),
        )

        def entries(st: Column) -> Column:
            return F.transform(
                st,
                lambda start, j: F.struct(
                    F.element_at(s, start).alias("term"),
                    (F.coalesce(F.try_element_at(st, j + 2), n + 1) - start).cast("bigint").alias("tf"),
                ),
            )

        return F.when(n == 0, F.array().cast(_EMPTY_VECTOR)).otherwise(_bind(starts, entries))

    return _bind(sorted_terms, with_starts)


def term_vector(kept: Column | str) -> Column:
    """`array<struct<term, tf>>` of a token array: stems with counts, by term.

    Terms are sorted ascending by UTF-8 bytes; the counts sum to the number
    of tokens. An empty or null array gives an empty vector.
    """
    k = F.coalesce(F.col(kept) if isinstance(kept, str) else kept, F.array().cast("array<string>"))
    return _run_lengths(F.sort_array(F.transform(k, porter_stem)))


def term_vectors(docs: DataFrame, kept: str = "kept", out: str = "terms") -> DataFrame:
    """Add each document's term vector (see `term_vector`)."""
    return docs.withColumn(out, term_vector(kept))


def term_frequencies(docs: DataFrame, keys: list[str], kept: str = "kept") -> DataFrame:
    """One row per document and term: `keys..., term, tf`.

    Different tokens with one stem add up; documents without kept tokens give
    no rows; documents that share a name are never merged.
    """
    return docs.select(*keys, F.inline(term_vector(kept)))


def term_frequencies_from_vectors(vectors: DataFrame, keys: list[str], terms: str = "terms") -> DataFrame:
    """Flatten precomputed term vectors into `keys..., term, tf` rows."""
    return vectors.select(*keys, F.inline(terms))


def by_term(tf: DataFrame) -> DataFrame:
    """Term frequencies hash-partitioned on `term`, ready for `inverted_index`.

    A partial posting list built on the map side holds as many entries as
    its input, so it saves no network and only adds memory and sorting work
    there; with the exchange first, each list is built once, after it.
    """
    return tf.repartition("term")


def inverted_index(tf: DataFrame) -> DataFrame:
    """One posting list per term: `term, postings array<struct<doc_name, tf>>`.

    Entries are ordered by tf descending, then name ascending by UTF-8 bytes.
    Pass `by_term(tf)` (or another frame hash-partitioned on `term`) so the
    lists are built after the exchange instead of partially on the map side.
    A term's whole list is one value, so one list must fit in a task's memory
    (`ranked_postings` is the flat form for lists that do not).
    """
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("tf")).alias("neg_tf"), F.col("doc_name"))))
    return tf.groupBy("term").agg(ordered.alias("_p")).select(
        "term",
        F.transform("_p", lambda p: F.struct(p["doc_name"].alias("doc_name"), (-p["neg_tf"]).alias("tf"))).alias(
            "postings"
        ),
    )


def postings_line(postings: Column | str) -> Column:
    """The text form of a posting list: `| ` then `name:tf, ` per entry."""
    p = F.col(postings) if isinstance(postings, str) else postings
    entries = F.transform(p, lambda e: F.concat(e["doc_name"], F.lit(":"), e["tf"].cast("string"), F.lit(", ")))
    return F.concat(F.lit("| "), F.array_join(entries, ""))


def format_postings(index: DataFrame) -> DataFrame:
    """`term, postings_text` for every posting list."""
    return index.select("term", postings_line("postings").alias("postings_text"))


def ranked_postings(tf: DataFrame, key: str = "record_id", method: str = "range") -> DataFrame:
    """Term frequencies with `rank`, the 1-based position in the term's list.

    The order is tf descending, name ascending by UTF-8 bytes, then `key`, so
    ranks have no gaps or ties.

    `method="range"` splits hot terms: the postings are range-partitioned on
    the whole sort key, so one term's rows may span many partitions; each
    partition ranks its share of a term locally, and a table with at most one
    row per partition gives every continued share its offset. The partitioned
    postings are checkpointed once (to the session's checkpoint folder), so
    both passes see the same split. No task ever holds more than its range of
    one term. `method="window"` ranks each term in one task with a window,
    which is simpler and faster when no list is large.
    """
    if method == "window":
        w = Window.partitionBy("term").orderBy(F.col("tf").desc(), F.col("doc_name"), F.col(key))
        return tf.withColumn("rank", F.row_number().over(w).cast("bigint"))
    spark = tf.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["term", "_neg_tf", "doc_name", key]
    keyed = tf.withColumn("_neg_tf", -F.col("tf")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (
            keyed.repartitionByRange(parts, *order)
            .withColumn("_part", F.spark_partition_id())
            .checkpoint(eager=True)
        )
    finally:
        keyed.unpersist()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("term", "_part").orderBy(*order[1:]))
    )
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint")
    ranked = local.join(F.broadcast(_range_offsets(ranged)), ["term", "_part"], "left").withColumn("rank", rank)
    return ranked.select(*tf.columns, "rank")


def _range_offsets(ranged: DataFrame) -> DataFrame:
    """`term, _part, _offset` for the terms that continue from earlier partitions.

    In range-partitioned postings a term's rows fill a contiguous run of
    partitions, so only a partition's smallest term can have rows in earlier
    partitions, and there it is each one's largest term. The result has at
    most one row per partition, whatever the vocabulary, which bounds the
    broadcast; each step aggregates to one row per task before any exchange.
    """
    ends = ranged.groupBy("_part").agg(F.min("term").alias("_first"), F.max("term").alias("_last"))
    last_terms = ends.select("_part", F.col("_last").alias("term"))
    last_counts = (
        ranged.select("_part", "term")
        .join(F.broadcast(last_terms), ["_part", "term"])
        .groupBy("_part", "term")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumnRenamed("_part", "_before")
    )
    firsts = ends.select("_part", F.col("_first").alias("term"))
    return (
        firsts.join(F.broadcast(last_counts), "term")
        .where(F.col("_before") < F.col("_part"))
        .groupBy("term", "_part")
        .agg(F.sum("_n").alias("_offset"))
    )


def term_document_frequency(tf: DataFrame) -> DataFrame:
    """Per term: `doc_freq` (documents holding it) and `coll_freq` (sum of tf)."""
    return tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum("tf").cast("bigint").alias("coll_freq"),
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """`total / count` rounded half up, exactly, in integer arithmetic; 0 if count is 0."""
    num = (total * 2 + count).cast("decimal(38,0)")
    den = (count * 2).cast("decimal(38,0)")
    return F.when(count > 0, F.floor(num / den)).otherwise(F.lit(0)).cast("bigint")


def stats_columns(length: str = "doc_length") -> list[Column]:
    """Aggregate columns `num_docs, total_length` for `corpus_stats`."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("num_docs"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_length"),
    ]


def with_mean(stats: DataFrame) -> DataFrame:
    """Add `avg_doc_length` to a frame of `num_docs, total_length`."""
    return stats.withColumn("avg_doc_length", rounded_mean(F.col("total_length"), F.col("num_docs")))


def corpus_stats(lengths: DataFrame, by: list[str] | None = None) -> DataFrame:
    """`num_docs, total_length, avg_doc_length`, globally or per `by` group.

    A global aggregate always gives one row, `(0, 0, 0)` for no documents.
    """
    agg = lengths.groupBy(*by).agg(*stats_columns()) if by else lengths.agg(*stats_columns())
    return with_mean(agg)
