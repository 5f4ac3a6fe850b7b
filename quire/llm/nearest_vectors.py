"""Nearest vectors by collision counting over query-centred windows.

Every vector is projected on random lines, and each line keeps its vectors in
sorted order. A query collides with the vectors in a window around its own
projection. All windows start narrow and widen step by step (virtual
rehashing: the sorted arrays stay, only the window's ends move), until enough
vectors have collided on `THRESHOLD` of the lines; those are verified by their
true inner product with the query.

Distance on the lines is Euclidean. To make it order vectors as the inner
product does, vectors get one more component that gives all of a block the
same length, and queries a zero.

Vectors and queries are cut into blocks of bounded size; a task indexes one
block of vectors and searches it for one block of queries, and the best of all
blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.tables import read_table

LINES = 96
THRESHOLD = 0.75  # share of the lines on which a vector must collide
WIDENED = 1.15  # growth of the windows in a step
VERIFIED = 0.1  # share of a block (beside ten times k) that must have collided before windows stop widening
VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        scaled = self.vectors / np.abs(self.vectors).max()  # so that no square is too small or too large
        squares = (scaled**2).sum(axis=1)
        filler = np.sqrt(np.maximum(squares.max() - squares, 0))
        self._lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
        projected = (scaled @ self._lines[:-1] + filler[:, None] * self._lines[-1]).T
        self._sorted = np.sort(projected, axis=1)
        places = np.argsort(np.argsort(projected, axis=1, kind="stable"), axis=1)
        self._places = places.astype(np.uint16)  # of every vector in each sorted line; a block has fewer than 2**16
        self._length = np.sqrt(squares.max())

    def _windows(self, centres: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The ends of every query's window in every sorted line after `step` widenings."""
        reach = 0.25 * self._length * WIDENED**step
        low = [np.searchsorted(line, c - reach, "left") for line, c in zip(self._sorted, centres.T)]
        high = [np.searchsorted(line, c + reach, "right") for line, c in zip(self._sorted, centres.T)]
        return np.array(low, np.uint16).T.copy(), np.array(high, np.uint16).T.copy()

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of the `k` best verified vectors, best first, ties to smaller ids."""
        units = queries / np.abs(queries).max(axis=1)[:, None]
        centres = (units * (self._length / np.sqrt((units**2).sum(axis=1)))[:, None]) @ self._lines[:-1]
        wanted = min(len(self.ids), 10 * k + int(VERIFIED * len(self.ids)))
        windows, step, answers = {}, 0, []
        for number, query in enumerate(queries):
            step = max(0, step - 1)  # neighbouring widths mostly suit the next query too
            while True:
                if step not in windows:
                    windows[step] = self._windows(centres, step)
                low, high = (ends[number][:, None] for ends in windows[step])
                inside = self._places - low < high - low  # places below the low end wrap to large numbers
                collisions = np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
                found = np.flatnonzero(collisions >= THRESHOLD * LINES)
                if len(found) >= wanted:
                    break
                step += 1
            found = found[self.ids[found] != query_ids[number]]
            scores = (self.vectors[found] * query).sum(axis=1)
            best = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(found) > k else np.arange(len(found))
            best = best[np.lexsort((self.ids[found[best]], -scores[best]))][:k]
            answers.append((self.ids[found[best]], scores[best]))
        return answers


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` nearest rows of `vectors(vec_id, embedding)` found for each of `queries`.

    Returns `(query_id, rank, vec_id, score)`, nearest first: the largest
    inner product in double precision, ties to the smaller vec_id; a query's
    own vec_id is no candidate. A vector takes no part if it is null, zero or
    holds a null or non-finite number, and is compared with vectors of its own
    dimension only. If there are fewer than `k` candidates, all are returned.
    Repeated rows of `vectors` count once. Other columns are ignored; an empty
    table gives an empty result.
    """

    def blocks(table: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = table.where(_usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        rows = rows.dropDuplicates(["vec_id"])
        n = max(1, -(-rows.count() // size))
        return rows.select("vec_id", "embedding", F.size("embedding").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("own")), n

    data, n_data = blocks(vectors, VECTOR_BLOCK)
    asked, n_asked = blocks(queries, QUERY_BLOCK)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.withColumnRenamed("own", "block").withColumn("query_block", each(n_asked)).groupBy("dim", "block", "query_block")
    asked = asked.withColumnRenamed("own", "query_block").withColumn("block", each(n_data)).groupBy("dim", "block", "query_block")

    def matrix(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            index = CollisionIndex(block["vec_id"].to_numpy(), matrix(block))
            query_ids = asked["vec_id"].to_numpy()
            for query_id, (ids, scores) in zip(query_ids, index.search(query_ids, matrix(asked), k)):
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    best = data.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` for every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
