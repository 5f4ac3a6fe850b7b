"""Stages of the corpus pipeline on small made-up documents, and the whole pipeline on stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "a", len(text or "")) for i, text in rows], DOCS)


def test_cuts_leave_other_characters_as_they_are(spark):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(30))
    # Made up for the test: "é" and "ĩ" share their last byte, and the second text holds replacement characters itself.
    docs = _docs(spark, [(1, f"first é{passage}"), (2, f"a \ufffd ĩ{passage} b \ufffd")])
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_substrings(spark, docs, "").collect()}
    assert got == {1: (f"first é{passage}", 7 + len(passage)), 2: ("a \ufffd ĩ b \ufffd", 9)}


def test_rows_without_id_stay_and_repeated_rows_go(spark):
    text = " ".join(f"word{i}" for i in range(40))
    # Made up for the test: a row delivered twice, a copy under another id, and rows without an id.
    docs = _docs(spark, [(1, text), (1, text), (2, text), (3, None), (3, None), (None, text), (None, "other")])
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(None, "other"), (None, text), (1, text), (3, None)]
    by_id = lambda rows: sorted(((r.doc_id, r.text) for r in rows), key=lambda r: (r[0] or 0, r[1] or ""))
    assert by_id(single.collect()) == want
    assert by_id(corpus_pipeline.cut_repeated_substrings(spark, single, "").collect()) == want
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mix(spark, single.where("text is not null"), ""), "")
    assert packed.where("doc_id is null").count() == 2


def test_toxic_documents_go(spark, scratch):
    texts = {i: f"word{i % 7} and {'grumbo zwickel' if i % 5 == 0 else 'kind'} words number {i}" for i in range(300)}  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = _docs(spark, [*texts.items(), (1, texts[1]), (None, None), (900, "")])
    kept = sorted((r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()), key=lambda i: (i is None, i))
    assert kept == [1, *(i for i in texts if i % 5), 900, None]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_of_an_empty_table(spark, small_tables, name, stage):
    assert stage(spark, _docs(spark, []), small_tables).collect() == []


def test_the_whole_pipeline(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables)
    ids = {r.doc_id for r in spark.read.parquet(os.path.join(small_tables, "documents.parquet")).collect()}
    places = rows.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert places and all(p.filled == p.end <= 4096 for p in places)
    assert {r.doc_id for r in rows.collect()} < ids
