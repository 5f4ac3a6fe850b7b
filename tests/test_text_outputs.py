"""Sharded text outputs of the dump: exact round trips of the table results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quire.operators import postings as P
from quire.plans import dump, text_outputs
from quire.plans.common import analysed_dump
from quire.sources import text_sinks as S
from tests.conftest import plan_text


def test_length_lines_round_trip(spark, tables):
    lines = sorted(r.line for r in text_outputs.write_doc_lengths(spark, tables).collect())
    want = sorted(f"{r.doc_name}\t{r.doc_length}" for r in dump.doc_lengths(spark, tables).collect())
    assert lines == want


def test_posting_lines_round_trip_in_eight_sorted_shards(spark, tables):
    written = text_outputs.write_postings(spark, tables).collect()
    want = sorted(f"{r.term}\t{r.postings_text}" for r in dump.postings_text(spark, tables).collect())
    assert sorted(r.line for r in written) == want
    assert {r.shard for r in written} == set(range(8))
    shards: dict[int, list[str]] = {}
    for r in written:
        shards.setdefault(r.shard, []).append(r.line.split("\t", 1)[0])
    terms = [t for ts in shards.values() for t in ts]
    assert len(terms) == len(set(terms))


@pytest.mark.parametrize("shards", [8, None])
def test_each_shard_file_is_sorted(spark, tables, scratch, shards):
    tf = P.term_frequencies(analysed_dump(spark, tables), ["record_id", "doc_name"])
    path = f"{scratch}/TermFrequencies"
    S.write_postings(tf, path, shards)
    lines = S.read_lines(spark, path).withColumn("key", F.split("line", "\t")[0])
    files = lines.groupBy("file").agg(F.collect_list("key").alias("keys")).collect()
    assert len(files) == (shards or len(files)) > 0
    for row in files:
        assert row.keys == sorted(row.keys, key=lambda k: k.encode())
    keys = [k for row in files for k in row.keys]
    assert len(keys) == len(set(keys))
    assert len(keys) == tf.select("term").distinct().count()


def test_lines_of_hot_repeated_and_few_terms(spark, scratch):
    rows = [(f"n{i % 300:03d}", "hot", i % 7) for i in range(3000)] + [("b", "a", 1), ("a", "a", 1), ("z", "a", 2)]
    path = f"{scratch}/postings"
    S.write_postings(spark.createDataFrame(rows, "doc_name string, term string, tf long"), path, 5)
    hot = sorted(((-tf, name) for name, term, tf in rows if term == "hot"))
    want = {"a\t| z:2, a:1, b:1, ", "hot\t| " + "".join(f"{name}:{-tf}, " for tf, name in hot)}
    assert {r.line for r in S.read_lines(spark, path).collect()} == want
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 5
    S.write_postings(spark.createDataFrame([], "doc_name string, term string, tf long"), f"{scratch}/none", 3)
    assert S.read_lines(spark, f"{scratch}/none").count() == 0


def test_no_list_is_collected_to_write_postings(spark, tables, scratch, monkeypatch):
    seen = []
    write = DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, *a, **k: seen.append(plan_text(self._df)) or write(self, *a, **k))
    text_outputs.write_postings(spark, tables)
    assert len(seen) == 1 and "Window" in seen[0] and "collect_list" not in seen[0]
    assert seen[0].count("Exchange hashpartitioning") == 1 and seen[0].count("Sort [") == 1


def test_shards_are_sorted_from_runs_of_postings(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "RUN", 7)
    rows = [(f"n{i % 30:03d}", term, i % 5) for term, n in (("a", 1), ("b", 7), ("hot", 100)) for i in range(n)]
    sorted_rows = []
    write = DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, *a, **k: sorted_rows.append(self._df.count()) or write(self, *a, **k))
    S.write_postings(spark.createDataFrame(rows, "doc_name string, term string, tf long"), f"{scratch}/postings", 2)
    assert sorted_rows == [1 + 1 + 15]
    lists = {t: sorted((-tf, name) for name, term, tf in rows if term == t) for t in ("a", "b", "hot")}
    want = {f"{t}\t| " + "".join(f"{name}:{-tf}, " for tf, name in entries) for t, entries in lists.items()}
    assert {r.line for r in S.read_lines(spark, f"{scratch}/postings").collect()} == want


def test_more_postings_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARE", 100)
    tf = spark.range(5000).selectExpr("concat('n', id) AS doc_name", "concat('t', id % 1000) AS term", "id % 3 AS tf")
    runs = S.posting_runs(tf)
    assert runs.rdd.getNumPartitions() == 50
    assert max(r.n for r in runs.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()) < 100
