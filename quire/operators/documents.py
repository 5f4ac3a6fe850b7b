"""Record parsing, cleaning, tokenising and stop-word removal.

All of these are narrow, per-row operators: they add columns, need no shuffle
and fuse into the scan's whole-stage code. Extra columns of the input are
carried through, so a caller can keep keys such as `dump_file`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text as T

# A stop list of up to this many distinct words is matched with an in-row hash
# lookup; a longer one goes through an exact join.
INLINE_STOP_WORDS = 10_000

# A longer list of up to this many distinct words (a few tens of MB) is
# broadcast to the join; past it the join shuffles, and adaptive execution
# splits the partitions of very frequent tokens.
BROADCAST_STOP_WORDS = 2_000_000


def parse_documents(records: DataFrame, value: str = "value") -> DataFrame:
    """Add `doc_name` and the raw `body` of each `[[Title]] body` record."""
    return records.withColumn("doc_name", T.record_name(value)).withColumn("body", T.record_body(value))


def malformed_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Records without a body, with `reason` `no_body` or `delimiters_only`.

    They are only reported: elsewhere they still count as empty documents.
    """
    return records.withColumn("reason", T.malformed_reason(value)).where(F.col("reason").isNotNull())


def clean_text(docs: DataFrame, text: str = "body", out: str = "cleaned") -> DataFrame:
    """Keep ASCII letters and spaces only, lower-cased."""
    return docs.withColumn(out, T.clean(text))


def tokenize(docs: DataFrame, text: str = "cleaned", out: str = "tokens") -> DataFrame:
    """Split cleaned text into its words, in order, repeats kept."""
    return docs.withColumn(out, T.words(text))


def stop_word_list(stopwords: DataFrame, limit: int = INLINE_STOP_WORDS) -> list[str] | None:
    """The distinct words of a stop list, or None when it has more than `limit`.

    Only a list of checked, bounded size is brought to the driver.
    """
    rows = stopwords.select("word").where(F.col("word").isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r.word for r in rows)


def remove_stopwords(
    docs: DataFrame,
    stopwords: DataFrame,
    tokens: str = "tokens",
    out: str = "kept",
    limit: int = INLINE_STOP_WORDS,
) -> DataFrame:
    """Drop tokens exactly equal to a stop word, keeping order and repeats.

    Matching is case-sensitive and untrimmed, and happens before stemming.
    A short list is applied in-row. A list longer than `limit` is applied by
    a join: each row gets its own id and explodes into its tokens with their
    positions (an empty row keeps one null token), the tokens are marked by a
    left join with the stop list (broadcast when its counted size is at most
    `BROADCAST_STOP_WORDS`), and the survivors are regrouped by row id.
    The row's other columns travel only with its first token. Rows need no
    key, so repeated identical rows stay separate.
    """
    words = stop_word_list(stopwords, limit)
    if words is not None:
        return docs.withColumn(out, T.drop_stop_words(tokens, words))
    columns = [c for c in docs.columns if c != out]
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*[F.col(c) for c in columns]).alias("_doc"))
    exploded = rows.select(
        "_row", "_doc", F.posexplode_outer(F.col("_doc").getField(tokens)).alias("pos", "token")
    ).withColumn("_doc", F.when(first, F.col("_doc")))
    stop = stopwords.select(F.col("word").alias("token")).distinct().withColumn("_stop", F.lit(True))
    if stop.limit(BROADCAST_STOP_WORDS + 1).count() <= BROADCAST_STOP_WORDS:
        stop = F.broadcast(stop)
    survivor = F.col("token").isNotNull() & F.col("_stop").isNull()
    grouped = (
        exploded.join(stop, "token", "left")
        .groupBy("_row")
        .agg(
            F.first("_doc", ignorenulls=True).alias("_doc"),
            F.sort_array(F.collect_list(F.when(survivor, F.struct("pos", "token")))).alias("_kept"),
        )
    )
    return grouped.select("_doc.*", F.transform("_kept", lambda s: s["token"]).alias(out))


def analyse(records: DataFrame, stopwords: DataFrame, value: str = "value") -> DataFrame:
    """Parse, clean, tokenise and drop stop words: adds `doc_name` and `kept`."""
    docs = tokenize(clean_text(parse_documents(records, value)))
    return remove_stopwords(docs, stopwords).drop("body", "cleaned", "tokens")


def analyse_text(docs: DataFrame, stopwords: DataFrame, text: str) -> DataFrame:
    """Clean, tokenise and drop stop words of a whole text column: adds `kept`.

    For tables whose text is a document as it is, without a `[[Title]]` head.
    """
    out = tokenize(clean_text(docs, text=text, out="_cleaned"), text="_cleaned", out="_tokens")
    return remove_stopwords(out, stopwords, tokens="_tokens").drop("_cleaned", "_tokens")


def doc_lengths(docs: DataFrame, kept: str = "kept") -> DataFrame:
    """Add `doc_length`: kept tokens with repeats, 0 for empty documents."""
    return docs.withColumn("doc_length", F.size(kept).cast("bigint"))
