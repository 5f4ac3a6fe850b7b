"""Indexes changed and loaded, over small made-up records and lines."""

from __future__ import annotations

import os

import pytest

from quire.plans.index_updates import read_index, replace_records, store_index, update_index
from quire.plans.indexing_job import build_index, build_index_tables
from quire.sources.text_sinks import load_index

RECORD = "record_id long, dump_file string, value string"


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_update_replaces_only_changed_records(spark, scratch):
    stop = spark.createDataFrame([("the",)], "word string")
    old = [(1, "f", "A]]the cat cat"), (2, "f", "A]]dog"), (3, "f", "B]]cow")]
    index = f"{scratch}/index"
    store_index(spark.createDataFrame(old, RECORD), stop, index)
    written = spark.createDataFrame([(2, "f", "C]]hen"), (4, "f", "D]]")], RECORD)
    deleted = spark.createDataFrame([(3,)], "record_id long")
    for version in (1, 2):
        assert rows(update_index(spark, index, written, deleted, stop)) == [(1, "a", "cat", 2), (2, "c", "hen", 1)]
        assert rows(read_index(spark, index, "lengths")) == [(1, "a", 2), (2, "c", 1), (4, "d", 0)]
        assert rows(read_index(spark, index, "statistics")) == [(3, 3, 1)]
        assert rows(spark.read.parquet(f"{index}/postings/version={version}")) == [(2, "c", "hen", 1)]


def test_updates_pass_over_failed_versions_and_are_merged_in_time(spark, scratch):
    stop, index = spark.createDataFrame([], "word string"), f"{scratch}/index"
    store_index(spark.createDataFrame([(i, "f", f"N{i}]]cat") for i in range(4)], RECORD), stop, index)
    nothing = spark.createDataFrame([], "record_id long")
    want = {i: (i, f"n{i}", "cat", 1) for i in range(4)}
    vector = "record_id long, doc_name string, doc_length long, terms array<struct<term: string, tf: long>>"
    for step in range(1, 8):
        if step == 2:  # made up: an update that stopped before its statistics were written
            for table in ("postings", "lengths", "changed"):
                read_index(spark, index, "lengths").write.parquet(f"{index}/{table}/version=2")
        row = (step % 5, f"new{step}", step, [("dog", step)])
        got = replace_records(spark, index, spark.createDataFrame([row], vector), nothing, whole_every=3)
        want[step % 5] = (step % 5, f"new{step}", "dog", step)
        assert rows(got) == sorted(want.values())
    whole = [v for v in os.listdir(f"{index}/postings") if not os.path.exists(f"{index}/changed/{v}")]
    assert sorted(whole) == ["version=0", "version=5", "version=9"]
    assert rows(read_index(spark, index, "statistics").select("num_docs")) == [(5,)]


def test_load_index_reads_odd_names_and_reports_broken_lines(spark, scratch):
    # Made-up lines; "lost" is broken by a line end in a name.
    lines = {
        "TermFrequencies": "\t\ncat\t| a, b: c:3, :2, x:1:1, \nlost\t| a:2, new\nline:1, \n",
        "DocumentFrequencies": "a, b: c\t12\n\t0\nbroken\n",
    }
    for part, text in lines.items():
        os.makedirs(f"{scratch}/index/{part}")
        with open(f"{scratch}/index/{part}/part-0.txt", "w", encoding="utf-8") as out:
            out.write(text)
    got = rows(load_index(spark, f"{scratch}/index", f"{scratch}/tables"))
    assert got == [("cat", 1, "a, b: c", 3), ("cat", 2, "", 2), ("cat", 3, "x:1", 1)]
    assert rows(spark.read.parquet(f"{scratch}/tables/lengths")) == [("", 0), ("a, b: c", 12)]
    unreadable = rows(spark.read.parquet(f"{scratch}/tables/unreadable").select("line"))
    assert unreadable == [("broken",), ("line:1, ",), ("lost\t| a:2, new",)]


def test_malformed_records_are_written_and_existing_tables_stop_the_job(spark, scratch):
    stop = spark.createDataFrame([("the",)], "word string")
    records = spark.createDataFrame([(1, "f", "A]]the cat"), (2, "f", "no end")], RECORD)
    spark.sql(f"CREATE DATABASE made_up LOCATION '{scratch}/db'")
    names = [f"made_up.{t}" for t in ("lengths", "postings", "malformed")]
    assert rows(build_index_tables(spark, records, stop, *names)) == [(2, 1, 1)]
    assert rows(spark.table(names[0])) == [(1, "a", 1), (2, "no end", 0)]
    assert [(r.term, r.postings[0].doc_name) for r in spark.table(names[1]).collect()] == [("cat", "a")]
    assert rows(spark.table(names[2])) == [("f", "no end", "no_body")]
    with pytest.raises(FileExistsError):
        build_index_tables(spark, records, stop, "made_up.other", "made_up.more", names[2])
    assert not spark.catalog.tableExists("made_up.other")

    with open(f"{scratch}/dump.txt", "w", encoding="utf-8") as out:
        out.write("[[A]]the cat\n[[no end")
    with open(f"{scratch}/stop.txt", "w", encoding="utf-8") as out:
        out.write("the\n")
    assert rows(build_index(spark, f"{scratch}/dump.txt", f"{scratch}/stop.txt", f"{scratch}/index")) == [(2, 1, 1)]
    bad = spark.read.json(f"{scratch}/index/MalformedRecords").select("dump_file", "value", "reason")
    assert rows(bad) == [("dump.txt", "no end", "no_body")]
