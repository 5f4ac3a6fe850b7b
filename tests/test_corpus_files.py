"""Reading corpora and stop lists from text files."""

from __future__ import annotations

import os

import pytest

from quire.sources.corpus import read_corpus, read_stopwords

# Made-up file contents for the test, some deliberately malformed.
BOUNDARIES = [
    ("[[A]]\nx y\n[[B]]\nz\n", ["[[A]]\nx y", "B]]\nz\n"]),
    ("\n[[A]]\nx", ["", "A]]\nx"]),
    ("[[A]]x\n[[", ["[[A]]x"]),
    ("[[A]]x\n[[\n[[B]]y", ["[[A]]x", "", "B]]y"]),
    ("[[A]]\r\nx\r\n[[B]]\r\ny", ["[[A]]\r\nx\r", "B]]\r\ny"]),
    ("[[A]]\nsee\n[[B]] more", ["[[A]]\nsee", "B]] more"]),
    ("﻿[[A]]x", ["[[A]]x"]),
    ("", []),
]


@pytest.mark.parametrize("content,records", BOUNDARIES)
def test_record_boundaries(spark, scratch, content, records):
    path = os.path.join(scratch, "f.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)
    got = [r.value for r in read_corpus(spark, path).orderBy("record_id").collect()]
    assert got == records


def test_tiny_splits_lose_and_repeat_nothing(spark, scratch):
    # Made-up records; bodies of varied length so that records cross split boundaries.
    values = [f"[[T{i}]]\n" + ("w" * (i % 37)) + f" body {i}" for i in range(300)]
    path = os.path.join(scratch, "many.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(values))
    expected = [values[0]] + [v[2:] for v in values[1:]]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        df = read_corpus(spark, path)
        assert df.rdd.getNumPartitions() > 20
        got = sorted(r.value for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(expected)


def test_stop_list_lines_are_verbatim(spark, scratch):
    path = os.path.join(scratch, "noisy")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("the\nThe\n the\n\tto\n\nthe\ndon't\n")
    got = sorted((r.list_name, r.word) for r in read_stopwords(spark, path).collect())
    assert got == sorted(("noisy", w) for w in ["the", "The", " the", "\tto", "", "don't"])


def test_stop_words_keep_carriage_returns(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    with open(path, "wb") as f:
        f.write(b"the\r\na\rb\n")
    assert {r.word for r in read_stopwords(spark, path).collect()} == {"the\r", "a\rb"}
