"""The passage model: its gradients, its attention and its verdicts on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quire.llm.passage_quality import N_FEATURES, PASSAGES, AttentionModel, learn_quality, passages, score_quality


def _texts(n, seed):
    """Made-up texts; a flawed one has a passage of symbols somewhere among good ones."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(pick.randint(100, 700))]
        if i % 3 == 0:
            at = pick.randrange(len(words) - 80)
            words[at : at + 80] = [w + "#$" for w in words[at : at + 80]]
        rows.append((i, " ".join(words), int(i % 3 != 0)))
    return rows


def test_held_out_texts_are_judged_by_their_worst_passage(spark):
    rows = _texts(600, 1)
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = table.drop("quality").withColumn("score", F.lit("old"))
    model = learn_quality(docs, table.where("doc_id % 2 = 0").unionByName(table.limit(3)).select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in score_quality(docs, model).where("doc_id % 2 = 1").collect()}
    assert np.mean([(got[i] > 0.5) == bool(good) for i, _, good in rows if i % 2]) > 0.95
    text = " ".join(["plain words here now"] * 64 + ["bad#$"] * 64 + ["more plain words here"] * 64)
    weights = model.attention(*passages(pa.array([text])))
    assert len(weights) == 9 and abs(weights.sum() - 1) < 1e-9


def test_odd_texts_get_scores(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "x"), (4, "x"), (5, "long " * 200_000), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame([(4, 1), (5, 0), (1, None)], "doc_id long, quality int"))
    got = score_quality(docs, model).collect()
    assert len(got) == 7 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2, 3)}) == 1 and len({r.score for r in got if r.doc_id == 4}) == 1
    unlearned = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(docs, unlearned).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).collect() == []


def test_every_word_is_in_a_passage():
    texts = pa.array(["a b c", None, "w " * 65, "w " * 10_000])
    features, bounds = passages(texts)
    assert np.diff(bounds).tolist() == [1, 1, 2, PASSAGES]
    assert np.rint(np.expm1(features[:, -2] * 4)).astype(int)[bounds[2] :].sum() == 65 + 10_000
    assert not features[1].any()


def test_gradients_match_differences():
    pick = np.random.default_rng(5)
    features, bounds, good = pick.standard_normal((12, N_FEATURES)), np.array([0, 3, 4, 12]), np.array([1.0, 0.0, 1.0])
    model = AttentionModel(N_FEATURES)

    def loss():
        scores = model.scores(features, bounds)
        return -np.mean(good * np.log(scores) + (1 - good) * np.log(1 - scores))

    for name, slope in model.gradients(features, bounds, good).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = model.parts[name][at]
        ends = []
        for step in (1e-5, -1e-5):
            model.parts[name][at] = before + step
            ends.append(loss())
        model.parts[name][at] = before
        assert abs((ends[0] - ends[1]) / 2e-5 - slope[at]) < 1e-6
