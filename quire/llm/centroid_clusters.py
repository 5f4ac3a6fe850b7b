"""Clusters of vectors around centroids, assigned through a vector-approximation file.

Beside each vector stands its approximation: for each dimension, the number of
the cell that holds the component. For a round's centroids, a lookup table
holds the least and the greatest squared difference that each cell allows, and
their sums over the dimensions bound the distance to every centroid. Distances
to full vectors are computed only for the centroids whose intervals overlap,
so an assignment equals that of computing all distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.integer_vectors import integer_vectors, matrix
from quire.llm.tables import read_table, stored

CELLS = 64  # of a dimension: six bits
SAMPLE = 2048  # vectors that the cells' borders are taken from; they do not affect any result
ROWS_AT_ONCE = 1024


@dataclass
class Cells:
    """Inner borders of each dimension's cells, and the least and greatest component in every cell."""

    borders: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def between(cls, sample: np.ndarray, least: np.ndarray, most: np.ndarray) -> Cells:
        """Cells of equal width over the sample's middle 98 hundredths; the outer ones reach to `least` and `most`."""
        first, last = np.quantile(sample, [0.01, 0.99], axis=0)
        borders = np.floor(first[:, None] + (last - first)[:, None] * np.linspace(0, 1, CELLS - 1)).astype(np.int64)
        return cls(borders, np.hstack([np.minimum(least[:, None], borders[:, :1]), borders]), np.hstack([borders, np.maximum(most[:, None], borders[:, -1:])]))

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """The cell number of every component."""
        return np.stack([np.searchsorted(b, column, side="right") for b, column in zip(self.borders, vectors.T)], axis=1).astype(np.uint8)


class CentroidSearch:
    """Nearest centroids of approximated vectors, ties to the smaller number."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self._centroids = centroids
        below = cells.low[:, :, None] - centroids.T[:, None, :]
        above = centroids.T[:, None, :] - cells.high[:, :, None]
        self._tables = np.concatenate([np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(below**2, above**2)], axis=2)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        found, k = np.empty(len(cells), np.int64), len(self._centroids)
        for at in range(0, len(cells), ROWS_AT_ONCE):
            part = cells[at : at + ROWS_AT_ONCE]
            bounds = np.zeros((len(part), 2 * k), np.int64)
            for table, column in zip(self._tables, part.T):
                bounds += table[column]
            possible = bounds[:, :k] <= bounds[:, k:].min(axis=1)[:, None]
            open_rows = possible.sum(axis=1) > 1
            found[at : at + len(part)] = possible.argmax(axis=1)
            row, centroid = np.nonzero(possible & open_rows[:, None])
            distances = np.full((len(part), k), np.iinfo(np.int64).max)
            distances[row, centroid] = self.distances(vectors[at + row], centroid)
            found[at + np.flatnonzero(open_rows)] = distances[open_rows].argmin(axis=1)
        return found

    def distances(self, vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """The squared distance of each vector to the centroid beside it."""
        return ((vectors - self._centroids[centroid]) ** 2).sum(axis=1)


def _limits(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest component of every dimension."""

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [part for batch in batches if len(batch) for v in [matrix(batch["embedding"], len(batch))] for part in (v.min(axis=0), v.max(axis=0))]
        if found:
            yield pa.RecordBatch.from_pydict({"least": [np.min(found, axis=0)], "most": [np.max(found, axis=0)]})

    parts = rows.select("embedding").mapInArrow(limits, "least array<int>, most array<int>")
    each = parts.select(F.posexplode(F.arrays_zip("least", "most"))).groupBy("pos").agg(F.min("col.least"), F.max("col.most"))
    _, least, most = zip(*sorted(map(tuple, each.collect())))
    return np.array(least, np.int64), np.array(most, np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, components: int = 64, seed: int = 2) -> DataFrame:
    """Assign each row of `vectors(vec_id, embedding)` to one of `k` centroids after `rounds` rounds of k-means.

    Components count as floor(256 * x). The first centroids are the vectors
    whose `<seed>:<vec_id>` has the smallest sha256; each round assigns all
    vectors to the nearest centroid (ties: the smaller number) and moves every
    centroid that has members to the floor of their mean. Returns `(vec_id,
    cluster, distance, cluster_inertia, inertia, centroid_sha256)`, distances
    squared.

    Rows with a null vec_id, a vector that is null or not of `components`
    numbers, a null or non-finite component, or numbers too large for exact
    distances are left out. Repeated rows count as often as they occur. With
    fewer vectors than `k`, each starts a cluster. Other columns are ignored;
    an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == components))
    rows = stored(integer_vectors(rows.select(F.col("vec_id").cast("long"), "embedding")).drop("dim"), "integer-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order, "vec_id", "embedding").limit(max(k, SAMPLE)).select("embedding").toArrow()
    columns = "vec_id long, cluster int, distance long"
    if not len(first):
        return spark.createDataFrame([], f"{columns}, cluster_inertia long, inertia long, centroid_sha256 string")
    sample = matrix(first["embedding"], len(first)).astype(np.int64)
    cells, centroids = Cells.between(sample, *_limits(rows)), sample[:k]

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells.approximate(matrix(batch["embedding"], len(batch))) if len(batch) else np.zeros((0, components), np.uint8)
            cut = pa.array(components * np.arange(len(batch) + 1, dtype=np.int32))
            yield batch.append_column("cells", pa.Array.from_buffers(pa.binary(), len(batch), [None, cut.buffers()[1], pa.py_buffer(found.tobytes())]))

    rows = stored(rows.mapInArrow(approximate, "vec_id long, embedding array<int>, cells binary"), "approximated-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], search: CentroidSearch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            if len(batch):
                codes = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(len(batch), -1)
                full = matrix(batch["embedding"], len(batch)).astype(np.int64)
                yield batch, full, search.nearest(codes, full)

    def member_sums(centroids: np.ndarray) -> DataFrame:
        """For each cluster the sums of its members' components, and their number as the last one."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), components + 1), np.int64)
            for _, full, cluster in assigned(batches, CentroidSearch(cells, centroids)):
                members = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[members], return_index=True)
                sums[present, :-1] += np.add.reduceat(full[members], starts)
                sums[:, -1] += np.bincount(cluster, minlength=len(centroids))
            present = np.flatnonzero(sums[:, -1])
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(present, pa.int32()), "sums": pa.array(list(sums[present]), pa.list_(pa.int64()))})

        parts = rows.mapInArrow(add, "cluster int, sums array<long>")
        return parts.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("part").alias("total"))

    for _ in range(rounds):
        totals = np.zeros((len(centroids), components + 1), np.int64)
        for r in member_sums(centroids).collect():  # as many rows as the centroids have numbers
            totals[r.cluster, r.place] = r.total
        moved = totals[:, :-1] // np.maximum(totals[:, -1:], 1)
        moved = np.where(totals[:, -1:] > 0, moved, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(cells, centroids)
        for batch, full, cluster in assigned(batches, search):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(search.distances(full, cluster))], ["vec_id", "cluster", "distance"])

    members = stored(rows.mapInArrow(measure, columns), "members")
    inertia = {r.cluster: int(r.total) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    summary = [(c, own, sum(inertia.values()), digest(centroids[c])) for c, own in inertia.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `embeddings` of 64 components in 40 clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
