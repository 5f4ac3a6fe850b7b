"""Learned judgements on held-out texts, vector search against brute force, mixing against its targets."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from quire.llm.mixing import mix_sources, share_out
from quire.llm.nearest_vectors import nearest_vectors
from quire.llm.quality_rules import count_text, judge_quality, learn_rules, rules_from_labels, text_statistics
from quire.llm.toxicity import grade_toxicity, learn_severity


def _labelled(spark, flaw):
    """Made-up texts, every fourth one with the flaw; only even ids are labelled."""
    pick = random.Random(6)
    rows = []
    for i in range(400):
        words = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
        rows.append((i, " ".join(flaw(pick, words) if i % 4 < 1 or i % 8 == 5 else words), int(i % 4 < 1 or i % 8 == 5)))
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, f) for i, _, f in rows if i % 2 == 0] + [(5000, None)], "doc_id long, flawed int")
    return docs, labels, {i: bool(f) for i, _, f in rows if i % 2}


def test_toxic_texts_are_found(spark):
    insult = ["grumbo", "zwickel", "snarfing"]  # made-up insults
    docs, labels, held_out = _labelled(spark, lambda pick, words: [*words, *pick.sample(insult, pick.randint(1, 3))])
    labels = labels.withColumnRenamed("flawed", "toxic")
    rows = {r.doc_id: r for r in grade_toxicity(docs, learn_severity(docs, labels)).collect()}
    assert all(rows[i].toxic == toxic for i, toxic in held_out.items())
    assert not rows[900].toxic and not rows[901].toxic and len(rows) == 402
    harmless = learn_severity(docs, labels.limit(0))
    assert grade_toxicity(docs.withColumn("toxic", F.lit("old")), harmless).where("toxic or severity > 0").count() == 0


def test_flawed_texts_are_dropped(spark):
    docs, labels, held_out = _labelled(spark, lambda pick, words: [w + "#$" for w in words])
    rules = rules_from_labels(docs, labels.withColumn("quality", 1 - F.col("flawed")))
    rows = {r.doc_id: r for r in judge_quality(docs, rules).collect()}
    assert all(rows[i].kept != flawed for i, flawed in held_out.items())
    assert rows[900].base_failed and rows[901].base_failed
    assert learn_rules({"n_words": np.arange(9.0)}, np.zeros(9, bool)) == []


def test_text_counts():
    assert count_text("a b c a b c\n\na b c a b c\n \n x#") == (13, 14, 1, 1, 12)
    assert count_text(None) == count_text("") == (0, 0, 0, 0, 0)


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(again), len(covered)


def test_counts_match_a_plain_version(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(["a", "b", "é", " ", " ", "\n", "#", "\t", "|", "a b a "]) for _ in range(pick.randint(0, 90))) for _ in range(400)]
    texts += [None, "", "x " * 2000, texts[5], texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(docs).collect()}
    assert got == {i: _plain_counts(text) for i, text in enumerate(texts)}
    assert judge_quality(docs.limit(0), []).collect() == []


def test_nearest_vectors_match_brute_force(spark):
    pick = np.random.default_rng(8)
    vectors = pick.standard_normal((600, 24)) * pick.uniform(0.5, 2, (600, 1))
    vectors[50:80] = vectors[50]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 10 = 0"), 20).collect()
    assert {r.query_id for r in got} == set(range(0, 600, 10))
    found = 0
    for query in range(0, 600, 10):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:20]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        found += len(set(best) & {r.vec_id for r in mine})
    assert found / (60 * 20) >= 0.9


def test_very_small_and_large_vectors_have_neighbours(spark):
    rows = [(i, [10.0 ** (-170 if i % 2 else 150) * (i + 1), 0.0]) for i in range(8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id < 2"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 6), (0, 4), (0, 2), (1, 6), (1, 4), (1, 2)]


def test_shares_respect_their_caps():
    assert share_out([10, 10, 10], [1, 2, 3]) == [5, 10, 15]
    assert share_out([1, 100], [3, 1]) == [3, 98]
    assert share_out([0, 0], [1, 2]) == [0, 0]


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    rows = [(i, " ".join(["w"] * (i * i % 97)), f"s{i % 4}" if i % 4 else None) for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    totals = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(totals) == 4 and all(abs(r.taken - r.target) < 0.01 * r.target for r in totals)
    assert mix_sources(docs).where("copies > 3 or copies < 0 or copies is null").count() == 0
    assert mix_sources(no_docs).collect() == []
