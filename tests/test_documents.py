"""Record parsing, malformed records, cleaning, tokens and stop words."""

from __future__ import annotations

from quire.operators import documents as D

STOP = ["a", "and", "of", "the"]

# Made-up records for the test, several deliberately malformed: (record, doc_name, body, reported reason)
PARSING = [
    ("[[A]]b", "a", "b", None),
    ("A]]b [[c]] d", "a", "b [[c", None),
    ("A]]\n", "a", "\n", None),
    ("A]]]x", "a", "]x", None),
    ("A]]]]x", "a", "", None),
    ("]]x", "", "x", None),
    ("A]]", "a", "", "no_body"),
    ("A]]]]", "a", "", "no_body"),
    ("no head", "no head", "", "no_body"),
    ("", "", "", "no_body"),
    ("]]", "", "", "delimiters_only"),
    ("]]]]", "", "", "delimiters_only"),
    ("A]]]", "a", "]", None),
    ("[[Café (2)]]x", "café (2)", "x", None),
]


def _records(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, value string")


def test_parse_documents(spark):
    recs = _records(spark, [p[0] for p in PARSING])
    got = {r.record_id: (r.doc_name, r.body) for r in D.parse_documents(recs).collect()}
    assert got == {i: (p[1], p[2]) for i, p in enumerate(PARSING)}


def test_malformed_records(spark):
    recs = _records(spark, [p[0] for p in PARSING])
    got = {r.record_id: r.reason for r in D.malformed_records(recs).collect()}
    assert got == {i: p[3] for i, p in enumerate(PARSING) if p[3]}


def test_null_value_is_an_empty_document(spark):
    recs = spark.createDataFrame([(1, None)], "record_id long, value string")
    docs = D.doc_lengths(D.analyse(recs, spark.createDataFrame([(w,) for w in STOP], "word string")))
    row = docs.first()
    assert (row.doc_name, row.doc_length, row.kept) == ("", 0, [])


# Made-up texts for the test: (text, kept tokens)
CLEANING = [
    ("end.\nStart", ["endstart"]),
    ("a\tb", ["ab"]),
    ("the\ncat", ["thecat"]),
    ("don't re-use", ["dont", "reuse"]),
    ("R2D2 in 1977", ["rd", "in"]),
    ("café über", ["caf", "ber"]),
    ("  x   y ", ["x", "y"]),
    ("THE The the", []),
    ("123 !!!", []),
    ("cat cat the cat", ["cat", "cat", "cat"]),
]


def _kept(spark, stop, limit=D.INLINE_STOP_WORDS):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "record_id long, body string")
    out = D.tokenize(D.clean_text(docs))
    stopwords = spark.createDataFrame([(w,) for w in stop], "word string")
    return {r.record_id: r.kept for r in D.remove_stopwords(out, stopwords, limit=limit).collect()}


def test_cleaning_tokens_and_stop_words(spark):
    assert _kept(spark, STOP) == {i: k for i, (_, k) in enumerate(CLEANING)}


def test_long_stop_list_join_path_matches_inline(spark):
    # limit=1 forces the exploded anti-join path; order, repeats and emptied rows must survive it.
    assert _kept(spark, STOP, limit=1) == _kept(spark, STOP)


def test_long_stop_list_shuffle_join_matches_inline(spark, monkeypatch):
    # A zero broadcast bound makes the long-list join shuffle instead of broadcasting.
    monkeypatch.setattr(D, "BROADCAST_STOP_WORDS", 0)
    assert _kept(spark, STOP, limit=1) == _kept(spark, STOP)


def test_stop_words_are_exact(spark):
    kept = _kept(spark, ["The", " the", "cat ", "don't", ""])
    assert kept[7] == ["the", "the", "the"]
    assert kept[9] == ["cat", "cat", "the", "cat"]
    assert kept[3] == ["dont", "reuse"]


def test_cleaned_text_keeps_spaces(spark):
    docs = spark.createDataFrame([(1, "a  b\t\tc -d")], "record_id long, body string")
    assert D.clean_text(docs).first().cleaned == "a  bc d"


def test_long_stop_list_keeps_repeated_rows_apart(spark):
    # Made-up rows: two identical copies and one emptied row, with a forced join path.
    docs = spark.createDataFrame(
        [(7, "the cat the"), (7, "the cat the"), (8, "the"), (9, None)], "rev_id long, body string"
    )
    stopwords = spark.createDataFrame([("the",)], "word string")
    out = D.analyse_text(docs, stopwords, text="body")
    inline = sorted((r.rev_id, tuple(r.kept)) for r in out.collect())
    spark_rows = D.remove_stopwords(
        D.tokenize(D.clean_text(docs, text="body", out="c"), text="c", out="t"), stopwords, tokens="t", limit=0
    )
    joined = sorted((r.rev_id, tuple(r.kept)) for r in spark_rows.collect())
    assert inline == joined == [(7, ("cat",)), (7, ("cat",)), (8, ()), (9, ())]
