"""Parsing and tokenising against plain-Python models, over random records."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.functions.text import malformed_reason
from quire.operators import documents as D

# Pieces of made-up, often deliberately malformed records.
RECORD_CHARS = st.sampled_from(["]]", "]", "[", "[[", "A", "b", "é", " ", "\n", "\t", "1", "'", "-", "x"])


def java_split_model(value: str):
    """(name, body, reason) of a record, from a split at `]]` that drops trailing empty pieces.

    An empty value is one empty piece; a value of only `]]` pairs has no pieces.
    """
    parts = [""] if value == "" else value.split("]]")
    if value != "":
        while parts and parts[-1] == "":
            parts.pop()
    name = parts[0].lower().replace("[", "").replace("]", "") if parts else ""
    body = parts[1] if len(parts) > 1 else ""
    reason = None if len(parts) > 1 else ("delimiters_only" if not parts else "no_body")
    return name, body, reason


def tokens_model(text: str, stop: set[str]) -> list[str]:
    cleaned = re.sub("[^a-zA-Z ]", "", text).lower()
    return [t for t in re.findall("[a-z]+", cleaned) if t not in stop]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(RECORD_CHARS, max_size=12).map("".join), min_size=1, max_size=40))
def test_parsing_matches_java_split(spark, values):
    recs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, value string")
    parsed = D.parse_documents(recs.withColumn("reason", malformed_reason("value")))
    got = {r.record_id: (r.doc_name, r.body, r.reason) for r in parsed.collect()}
    assert got == {i: java_split_model(v) for i, v in enumerate(values)}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aZb c\t\nÉé'-9.THE the", max_size=30), min_size=1, max_size=40))
def test_tokens_match_regex_model(spark, texts):
    stop = {"the", "a", "c"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "record_id long, body string")
    words = spark.createDataFrame([(w,) for w in sorted(stop)], "word string")
    out = D.remove_stopwords(D.tokenize(D.clean_text(docs)), words)
    got = {r.record_id: r.kept for r in out.collect()}
    assert got == {i: tokens_model(t, stop) for i, t in enumerate(texts)}
