"""Hard negatives: vectors of another label that are almost as near to an anchor as its positives.

Each block of vectors chooses reference directions among its own vectors.
Vectors of one label nearest to one reference, in order of their angle to it,
form windows. An anchor's angle to the reference then gives, by the triangle
inequality, the least and the greatest cosine it can have with a window's
vectors; times the lengths, rounded outward, these bound its scores. Only
windows whose bounds reach into the wanted range are scored, in exact integer
arithmetic, so the bounds spare work but never change a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.integer_vectors import integer_vectors, matrix
from quire.llm.tables import stored

REFERENCES = 16
WINDOW = 256  # vectors in a window at most
VECTOR_BLOCK = 8192
ANCHOR_BLOCK = 1024
_SLACK = 1e-6  # of an angle, far above the rounding error of arccos

WINDOWS = "dim int, block int, label long, reference array<double>, nearest double, farthest double, shortest double, longest double, ids array<long>, vectors array<int>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1)), 1e-300)[:, None]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def angle_windows(block: pa.Table) -> pa.Table:
    """One row for each window of a block `(dim, block, vec_id, label, embedding)`; of equal vec_ids one row counts."""
    ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
    vectors = matrix(block["embedding"], len(block)).astype(np.float64)
    order = np.lexsort((*vectors.T, labels, ids))
    order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    units, lengths = _unit(vectors), np.sqrt((vectors**2).sum(axis=1))
    references, near = [units[lengths.argmax()]], np.where(lengths > 0, -1.0, 1.0)
    while len(references) < min(REFERENCES, len(ids)):  # the next one is the farthest from those before
        near = np.maximum(near, units @ references[-1])
        references.append(units[near.argmin()])
    cosines = units @ np.array(references).T
    own = cosines.argmax(axis=1)
    angles = _angles(cosines[np.arange(len(ids)), own])
    order = np.lexsort((angles, own, labels))
    changes = (np.diff(labels[order], prepend=labels[order[0]]) != 0) | (np.diff(own[order], prepend=own[order[0]]) != 0)
    group_starts = np.concatenate([[0], np.flatnonzero(changes), [len(order)]])
    rows = []
    for first, end in zip(group_starts, group_starts[1:]):
        for at in range(first, end, WINDOW):
            members = np.sort(order[at : min(at + WINDOW, end)])  # in the order of their ids
            rows.append({
                "dim": vectors.shape[1], "block": block["block"][0].as_py(), "label": int(labels[members[0]]), "reference": references[own[members[0]]],
                "nearest": angles[members].min(), "farthest": angles[members].max(), "shortest": lengths[members].min(), "longest": lengths[members].max(),
                "ids": ids[members], "vectors": vectors[members].ravel().astype(np.int32),
            })
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()), *[pa.float64()] * 4, pa.list_(pa.int64()), pa.list_(pa.int32())]
    return pa.Table.from_pylist(rows, pa.schema(list(zip((c.split()[0] for c in WINDOWS.split(", ")), kinds))))


def score_bounds(anchors: np.ndarray, window: dict) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest product that each anchor can have with a vector of the window."""
    lengths = np.sqrt((anchors**2).sum(axis=1))
    angle = _angles(_unit(anchors) @ np.array(window["reference"]))
    gap = np.maximum(np.maximum(angle - window["farthest"], window["nearest"] - angle) - _SLACK, 0)
    total = angle + window["farthest"]
    total = np.where(angle + window["nearest"] > np.pi, 2 * np.pi - angle - window["nearest"], np.minimum(total, np.pi)) + _SLACK
    most, least = np.cos(gap), np.cos(np.minimum(total, np.pi))
    most = lengths * most * np.where(most > 0, window["longest"], window["shortest"])
    least = lengths * least * np.where(least < 0, window["longest"], window["shortest"])
    spare = 1 + 1e-9 * lengths * window["longest"]
    return np.floor(least - spare), np.ceil(most + spare)


class BestFound:
    """The `k` highest scores of each row with their ids, ties to smaller ids."""

    def __init__(self, n_rows: int, k: int):
        self.scores = np.full((n_rows, k), -np.inf)
        self.ids = np.full((n_rows, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in `scores` of `rows` (a matrix, which is overwritten) for ascending `ids`."""
        found, at = [(self.scores[rows], self.ids[rows])], np.arange(len(rows))
        for _ in range(min(self.scores.shape[1], len(ids))):
            best = scores.argmax(axis=1)  # the first of equal ones
            found.append((scores[at, best][:, None], ids[best][:, None]))
            scores[at, best] = -np.inf
        scores, ids = (np.hstack(part) for part in zip(*found))
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def find_positives(windows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """The `k` best rows of each anchor's own label in one block of vectors."""
    best = BestFound(len(anchors), k if len(windows) else 0)
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = matrix(anchors["embedding"], len(anchors)).astype(np.float64) if len(anchors) else None
    for window in windows.to_batches(1) if len(anchors) else []:
        window = {name: window[name][0].as_py() if name != "vectors" else matrix(window[name], len(window["ids"][0])) for name in window.schema.names}
        asking = np.flatnonzero(labels == window["label"])
        asking = asking[score_bounds(vectors[asking], window)[1] >= best.scores[asking, -1]]
        if len(asking):
            scores, found = vectors[asking] @ window["vectors"].T.astype(np.float64), np.array(window["ids"])
            scores[ids[asking][:, None] == found] = -np.inf
            best.add(asking, scores, found)
    row, place = np.nonzero(best.scores > -np.inf)
    return pa.table({"anchor_id": ids[row], "positive_id": best.ids[row, place], "positive_score": best.scores[row, place].astype(np.int64)})


def find_negatives(windows: pa.Table, anchors: pa.Table, k: int, percent: tuple[int, int]) -> pa.Table:
    """For each positive of each anchor, the `k` best rows of other labels in the wanted range, in one block of vectors."""
    positives = anchors["positives"].combine_chunks() if len(anchors) else pa.array([], pa.list_(pa.int64()))
    owner = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    if len(owner) and len(windows):
        vectors = matrix(anchors["embedding"], len(anchors)).astype(np.float64)
        positive_ids, positive_scores = (positives.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score"))
    else:
        owner, positive_ids, positive_scores = owner[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, most = -((-percent[0] * positive_scores) // 100), percent[1] * positive_scores // 100
    best = BestFound(len(owner), k)
    for window in windows.to_batches(1) if len(owner) else []:
        window = {name: window[name][0].as_py() if name != "vectors" else matrix(window[name], len(window["ids"][0])) for name in window.schema.names}
        low, high = score_bounds(vectors, window)
        wanted = np.maximum(least, best.scores[:, -1])
        pairs = np.flatnonzero((labels[owner] != window["label"]) & (low[owner] <= most) & (high[owner] >= wanted) & (least <= most))
        if len(pairs):
            asking, row = np.unique(owner[pairs], return_inverse=True)
            scores = (vectors[asking] @ window["vectors"].T.astype(np.float64))[row]
            scores[(scores < least[pairs][:, None]) | (scores > most[pairs][:, None])] = -np.inf
            best.add(pairs, scores, np.array(window["ids"]))
    row, place = np.nonzero(best.scores > -np.inf)
    return pa.table({
        "anchor_id": ids[owner[row]], "positive_id": positive_ids[row], "positive_score": positive_scores[row],
        "negative_id": best.ids[row, place], "negative_score": best.scores[row, place].astype(np.int64),
    })


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Mine hard negatives from `vectors(vec_id, label, embedding)` for the rows that `is_anchor` selects.

    Components count as floor(256 * x), and a row's score is its integer inner
    product with the anchor. An anchor's positives are the `n_positives` other
    rows of its label with the highest scores. For each positive, the result
    holds the `n_negatives` best rows of other labels that score from
    `percent[0]` to `percent[1]` hundredths of the positive's score:
    `(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`, ties to the smaller vec_id, fewer if there are fewer.

    Rows with a null vec_id, label or vector, a null or non-finite component,
    or numbers too large for exact products take no part, and vectors are only
    compared with those of their own dimension. Of rows that repeat a vec_id
    one counts. Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))).where("vec_id is not null and label is not null")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "is_anchor", "embedding")
    rows = stored(integer_vectors(rows).where("dim > 0"), "integer-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_blocks, n_asked = (max(1, -(-n // size)) for n, size in ((total, VECTOR_BLOCK), (asked, ANCHOR_BLOCK)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    blocks = rows.select("dim", part(n_blocks).alias("block"), "vec_id", "label", "embedding")
    windows = stored(blocks.groupBy("dim", "block").applyInArrow(angle_windows, WINDOWS), "angle-windows")
    windows = windows.withColumn("anchor_block", every(n_asked)).groupBy("dim", "block", "anchor_block")
    anchors = rows.where("is_anchor").dropDuplicates(["vec_id"]).select("dim", part(n_asked).alias("anchor_block"), "vec_id", "label", "embedding")
    everywhere = lambda anchors: anchors.withColumn("block", every(n_blocks)).groupBy("dim", "block", "anchor_block")
    search = "anchor_id long, positive_id long, positive_score long"

    found = windows.cogroup(everywhere(anchors)).applyInArrow(lambda w, a: find_positives(w, a, n_positives), search)
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n_positives)
    positives = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    search += ", negative_id long, negative_score long"
    found = windows.cogroup(everywhere(anchors)).applyInArrow(lambda w, a: find_negatives(w, a, n_negatives, percent), search)
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
