"""Hard negatives and centroid clusters against plain versions, on vectors with odd rows among them."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives
from quire.llm.centroid_clusters import CentroidSearch, Cells, cluster_vectors
from quire.llm.hard_negatives import angle_windows, mine_hard_negatives, score_bounds

DIM = 16
SCHEMA = "vec_id long, embedding array<double>, label int, note string, cluster int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors around a few directions, of unlike lengths, with copies and a zero among them."""
    pick = np.random.default_rng(3)
    around = pick.standard_normal((6, DIM))
    rows = around[pick.integers(0, 6, 500)] * 0.4 + pick.standard_normal((500, DIM)) * pick.uniform(0.05, 0.5, (500, 1))
    rows[100:140] = rows[100]
    rows[7] = 0
    return [(i, v.tolist(), int(pick.integers(0, 3)) if i % 3 else 0, "x", 1) for i, v in enumerate(rows)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [
        (900, None, 1, None, 1), (901, [None] * DIM, 1, None, 1), (902, [float("nan")] * DIM, 1, None, 1), (903, [float("inf")] + [1.0] * (DIM - 1), 1, None, 1),
        (905, [1e300] * DIM, 1, None, 1), (906, [], 1, None, 1), (None, [1.0] * DIM, 1, None, 1), (910, [1.0, 2.0], 1, None, 1),
    ]
    return spark.createDataFrame(vectors + odd, SCHEMA)


def _plain_negatives(rows, is_anchor, percent=(50, 95)):
    numbers = {i: [int(np.floor(256 * x)) for x in v] for i, v, *_ in rows}
    labels = {r[0]: r[2] for r in rows}
    found = set()
    for anchor in filter(is_anchor, numbers):
        scores = {i: sum(a * b for a, b in zip(numbers[anchor], v)) for i, v in numbers.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            p = scores[positive]
            near = [i for i in order if labels[i] != labels[anchor] and percent[0] * p <= 100 * scores[i] <= percent[1] * p]
            found |= {(anchor, positive, rank, i, p, scores[i]) for rank, i in enumerate(near[:3], 1)}
    return found


def test_hard_negatives_match_a_plain_search(table, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    repeated = table.unionByName(table.where("vec_id < 30"))
    got = mine_hard_negatives(repeated, F.expr("vec_id % 10 = 0")).collect()
    expected = _plain_negatives(vectors, lambda i: i % 10 == 0)
    assert len(got) == len(expected) > 300 and set(map(tuple, got)) == expected
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(table, F.lit(False)).collect() == []


def test_angle_bounds_hold_and_leave_windows_out():
    pick = np.random.default_rng(6)
    around = pick.standard_normal((6, DIM))
    numbers = np.floor(256 * (around[pick.integers(0, 6, 500)] * pick.uniform(0.5, 2, (500, 1)) + 0.1 * pick.standard_normal((500, DIM))))
    numbers[7] = 0
    block = {"dim": [DIM] * 500, "block": pa.array([0] * 500, pa.int32()), "vec_id": list(range(500)), "label": [0] * 500, "embedding": list(numbers.astype(np.int32))}
    windows = angle_windows(pa.table(block)).to_pylist()
    assert sorted(i for w in windows for i in w["ids"]) == list(range(500))
    left_out = 0
    for window in windows:
        low, high = score_bounds(numbers, window)
        scores = numbers @ np.array(window["vectors"]).reshape(-1, DIM).T
        assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
        left_out += (high < 0.5 * (numbers**2).sum(axis=1)).sum()
    assert left_out > 0.2 * len(windows) * len(numbers)


def _plain_clusters(rows, k, rounds):
    numbers = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, *_ in rows}
    first = sorted(numbers, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids, all_rows = np.array([numbers[i] for i in first]), np.array(list(numbers.values()))
    distances = lambda: ((all_rows[:, None, :] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = distances().argmin(axis=1)
        centroids = np.array([all_rows[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    own, least = distances().argmin(axis=1), distances().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {(i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), digest[c]) for i, c, d in zip(numbers, own, least)}


@pytest.mark.parametrize("k", [12, 600])
def test_clusters_match_plain_k_means(table, vectors, k):
    got = cluster_vectors(table, k, rounds=4, components=DIM).collect()
    assert len(got) == 500 and set(map(tuple, got)) == _plain_clusters(vectors, k, 4)


def test_clusters_of_repeated_and_no_rows(table):
    twice = cluster_vectors(table.unionByName(table), 12, rounds=1, components=DIM).collect()
    assert len(twice) == 1000 and len(set(twice)) == 500
    assert cluster_vectors(table.limit(0), components=DIM).collect() == []


def test_cells_settle_most_vectors_without_their_components():
    pick = np.random.default_rng(4)
    centroids = pick.integers(-200, 200, (10, DIM))
    vectors = centroids[pick.integers(0, 10, 400)] + pick.integers(-9, 10, (400, DIM))
    cells = Cells.between(vectors, vectors.min(axis=0), vectors.max(axis=0))
    search, fetched = CentroidSearch(cells, centroids), []
    measure = search.distances
    search.distances = lambda rows, centroid: fetched.append(len(rows)) or measure(rows, centroid)
    assert (search.nearest(cells.approximate(vectors), vectors) == ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert sum(fetched) < 0.05 * len(vectors) * len(centroids)
