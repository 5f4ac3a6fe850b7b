"""The index end to end: golden corpus, equal names, statistics and properties."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.operators import documents as D
from quire.operators import postings as P
from quire.plans.indexing_job import StopAfter, build_index
from quire.sources import text_sinks as S
from tests.conftest import as_multiset

# A made-up corpus for the test, with merged stems, ties, an emptied document and a mean of 2.5.
GOLDEN_CORPUS = "[[Alpha]]\nThe cats and the cat are running.\n[[Gamma]]\nPonies of the cat\n[[Beta]]\nA cat runs, runs and runs!\n[[Delta]]\nThe and of"
GOLDEN_LENGTHS = ["alpha\t4", "beta\t4", "delta\t0", "gamma\t2"]
GOLDEN_POSTINGS = ["ar\t| alpha:1, ", "cat\t| alpha:2, beta:1, gamma:1, ", "poni\t| gamma:1, ", "run\t| beta:3, alpha:1, "]


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _lines(spark, path):
    return sorted(r.line for r in S.read_lines(spark, path).collect())


def _stop_file(folder):
    return _write(folder, "stop", "a\nand\nof\nthe\n")


def test_golden_corpus_from_file_to_file(spark, scratch):
    corpus = _write(scratch, "corpus.txt", GOLDEN_CORPUS)
    out = os.path.join(scratch, "out")
    stats = build_index(spark, corpus, _stop_file(scratch), out, shards=3).first()
    assert tuple(stats) == (4, 10, 3)
    assert _lines(spark, f"{out}/{S.LENGTHS_DIR}") == GOLDEN_LENGTHS
    assert _lines(spark, f"{out}/{S.POSTINGS_DIR}") == GOLDEN_POSTINGS
    files = [f for f in os.listdir(f"{out}/{S.POSTINGS_DIR}") if f.startswith("part-")]
    assert len(files) == 3
    with pytest.raises(FileExistsError):
        build_index(spark, corpus, _stop_file(scratch), out)


def test_shards_are_sorted_and_hold_each_key_once(spark, scratch):
    corpus = _write(scratch, "corpus.txt", GOLDEN_CORPUS)
    out = os.path.join(scratch, "out")
    build_index(spark, corpus, _stop_file(scratch), out, shards=2)
    for part in (S.LENGTHS_DIR, S.POSTINGS_DIR):
        seen = []
        for name in sorted(os.listdir(f"{out}/{part}")):
            if not name.startswith("part-"):
                continue
            with open(f"{out}/{part}/{name}", encoding="utf-8") as f:
                keys = [line.split("\t", 1)[0] for line in f.read().splitlines()]
            assert keys == sorted(keys, key=lambda k: k.encode())
            seen.extend(sorted(set(keys)))
        assert len(seen) == len(set(seen))


def test_resume_after_stop_matches_one_run(spark, scratch):
    corpus = _write(scratch, "corpus.txt", GOLDEN_CORPUS)
    out = os.path.join(scratch, "out")
    with pytest.raises(StopAfter):
        build_index(spark, corpus, _stop_file(scratch), out, stop_after=S.LENGTHS_DIR)
    assert not os.path.exists(f"{out}/{S.POSTINGS_DIR}")
    stats = build_index(spark, corpus, _stop_file(scratch), out, resume=True).first()
    assert tuple(stats) == (4, 10, 3)
    assert _lines(spark, f"{out}/{S.LENGTHS_DIR}") == GOLDEN_LENGTHS
    assert _lines(spark, f"{out}/{S.POSTINGS_DIR}") == GOLDEN_POSTINGS


def test_equal_names_are_not_merged(spark, scratch):
    corpus = _write(scratch, "dup.txt", "[[Dup]]\ncat cat\n[[DUP]]\ncat\n[[dup]]\ncat")
    out = os.path.join(scratch, "out")
    stats = build_index(spark, corpus, _stop_file(scratch), out).first()
    assert tuple(stats) == (3, 4, 1)
    assert _lines(spark, f"{out}/{S.LENGTHS_DIR}") == ["dup\t1", "dup\t1", "dup\t2"]
    assert _lines(spark, f"{out}/{S.POSTINGS_DIR}") == ["cat\t| dup:2, dup:1, dup:1, "]


def test_empty_corpus_statistics(spark):
    empty = spark.createDataFrame([], "doc_length bigint")
    assert tuple(P.corpus_stats(empty).first()) == (0, 0, 0)


def test_mean_rounds_half_up(spark):
    lengths = spark.createDataFrame([(1,), (2,), (3,), (4,)], "doc_length bigint")
    assert tuple(P.corpus_stats(lengths).first()) == (4, 10, 3)
    lengths = spark.createDataFrame([(1,), (2,)], "doc_length bigint")
    assert tuple(P.corpus_stats(lengths).first()) == (2, 3, 2)


def _dump_docs(spark, tables):
    from quire.plans.common import analysed_dump

    return D.doc_lengths(analysed_dump(spark, tables))


def test_frequencies_sum_to_lengths(spark, tables):
    docs = _dump_docs(spark, tables)
    tf = P.term_frequencies(docs, ["record_id"]).groupBy("record_id").agg(F.sum("tf").alias("s"))
    joined = docs.join(tf, "record_id", "left").where(F.coalesce("s", F.lit(0)) != F.col("doc_length"))
    assert joined.count() == 0
    total = docs.agg(F.sum("doc_length")).first()[0]
    coll = P.term_document_frequency(P.term_frequencies(docs, ["record_id"])).agg(F.sum("coll_freq")).first()[0]
    assert total == coll


def test_posting_lists_are_ordered(spark, tables):
    docs = _dump_docs(spark, tables)
    index = P.inverted_index(P.term_frequencies(docs, ["record_id", "doc_name"])).collect()
    for row in index:
        keys = [(-p.tf, p.doc_name.encode()) for p in row.postings]
        assert keys == sorted(keys)
        assert row.postings


def test_ranks_have_no_gaps(spark, tables):
    docs = _dump_docs(spark, tables)
    ranked = P.ranked_postings(P.term_frequencies(docs, ["record_id", "doc_name"]))
    bad = ranked.groupBy("term").agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.countDistinct("rank").alias("d"))
    assert bad.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables):
    from quire.plans import dump

    one = as_multiset(dump.postings_text(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = as_multiset(dump.postings_text(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == other


def test_range_split_ranks_equal_window_ranks(spark, tables):
    docs = _dump_docs(spark, tables)
    tf = P.term_frequencies(docs, ["record_id", "doc_name"])
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        split = as_multiset(P.ranked_postings(tf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    whole = as_multiset(P.ranked_postings(tf, method="window").collect())
    assert split == whole


def test_hot_term_spans_partitions_and_keeps_ranks(spark):
    # Made-up postings: one term held by most documents, with ties on tf and name.
    rows = [("hot", i, f"n{i % 7}", 1 + i % 3) for i in range(3000)] + [("cold", i, "x", 1) for i in range(5)]
    tf = spark.createDataFrame(rows, "term string, record_id long, doc_name string, tf long")
    ranked = P.ranked_postings(tf).where(F.col("term") == "hot").orderBy("rank").collect()
    keys = [(-r.tf, r.doc_name, r.record_id) for r in ranked]
    assert keys == sorted(keys)
    assert [r.rank for r in ranked] == list(range(1, 3001))


def test_range_split_over_many_partitions_equals_window(spark):
    # Made-up postings: one term spread over most of 64 range partitions,
    # with ties on tf and name, between smaller terms.
    rows = [("hot", i, f"n{i % 5}", 1 + i % 2) for i in range(400)]
    rows += [(f"t{i % 9}", 1000 + i, "x", 1) for i in range(30)] + [("zz", 5000, "y", 3)]
    tf = spark.createDataFrame(rows, "term string, record_id long, doc_name string, tf long")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        split = as_multiset(P.ranked_postings(tf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert split == as_multiset(P.ranked_postings(tf, method="window").collect())


# Made-up postings: terms weighted toward one hot term, names with ties and a
# non-ASCII name, small frequencies so ties on tf are common.
POSTING = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "hot", "a", "b", "é"]),
    st.sampled_from(["n1", "n10", "n9", "N", "ü", ""]),
    st.integers(min_value=1, max_value=3),
)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(POSTING, min_size=1, max_size=300), parts=st.integers(min_value=2, max_value=24))
def test_range_split_ranks_match_a_sorted_model(spark, rows, parts):
    data = [(term, i, name, tf) for i, (term, name, tf) in enumerate(rows)]
    tf = spark.createDataFrame(data, "term string, record_id long, doc_name string, tf long")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = {(r.term, r.record_id): r.rank for r in P.ranked_postings(tf).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for term in {t for t, _, _, _ in data}:
        ordered = sorted((r for r in data if r[0] == term), key=lambda r: (-r[3], r[2].encode(), r[1]))
        want.update({(term, r[1]): k for k, r in enumerate(ordered, start=1)})
    assert got == want


def test_range_split_of_no_postings_is_empty(spark):
    tf = spark.createDataFrame([], "term string, record_id long, doc_name string, tf long")
    ranked = P.ranked_postings(tf)
    assert ranked.columns == ["term", "record_id", "doc_name", "tf", "rank"]
    assert ranked.count() == 0
