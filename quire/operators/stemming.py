"""Stemming of token columns and of free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.porter import porter_stem


def stem_tokens(docs: DataFrame, kept: str = "kept") -> DataFrame:
    """Every distinct token of a corpus with its stem: `(token, term)`.

    The vocabulary is deduplicated (partially on the map side) before the
    stemmer runs, so each distinct token is stemmed once.
    """
    vocab = docs.select(F.explode(kept).alias("token")).distinct()
    return vocab.withColumn("term", porter_stem("token"))


def stemmed_text(text: Column | str) -> Column:
    """The text with each run of ASCII letters lower-cased and stemmed.

    Every other character, non-ASCII letters included, stays in place; there
    is no stop list and no length cap. A null text gives `""`.
    """
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    runs = F.regexp_extract_all(t, F.lit("[A-Za-z]+|[^A-Za-z]+"), 0)
    stemmed = F.transform(
        runs, lambda r: F.when(r.rlike("^[A-Za-z]"), porter_stem(F.lower(r))).otherwise(r)
    )
    return F.array_join(stemmed, "")


def stem_text(df: DataFrame, text: str, out: str = "stemmed") -> DataFrame:
    """Add `out`, the stemmed rewrite of a text column (see `stemmed_text`)."""
    return df.withColumn(out, stemmed_text(text))
