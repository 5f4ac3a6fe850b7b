"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A document's set of word shingles is placed into the bins of a sketch in
rounds: in the first rounds every shingle goes to a random bin, later round
`i` sends all shingles to bin `i - bins`, and a bin keeps its smallest value
of the earliest round that reached it. So every bin fills, whatever the size
of the set, and the share of equal bins estimates the Jaccard similarity with
the concentration of full MinHash. Sketches are cut into bands; texts that
share a band are compared on their full sets.

Distinct texts that bands connect form a candidate group. A group is cut into
blocks of bounded size, each pair of blocks is compared in one task with
bitmaps of its shared shingles, and only a spanning forest of its links leaves
the task. Copies with equal shingle sets are joined before any of that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quire.llm.tables import broadcast_if_small, connected, read_table, stored
from quire.llm.text_arrays import list_array, mix, shingles, slices

MISSED = 1e-6  # chance that no band of two texts at the threshold agrees
BLOCK = 1024  # distinct texts of one block of a candidate group

_EMPTY = np.iinfo(np.uint64).max


def band_shape(threshold: float) -> tuple[int, int]:
    """Rows per band and number of bands that miss a pair at `threshold` with chance `MISSED` at most."""
    if threshold >= 1:
        return 1, 1
    rows = max(1, round(math.log(0.27) / math.log(threshold)))
    return rows, math.ceil(math.log(MISSED) / math.log(1 - threshold**rows))


def fast_sketches(hashes: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One row of `bins` values for each set; rows of empty sets keep the empty mark."""
    n_sets = len(bounds) - 1
    sketch = np.full(n_sets * bins, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    for step in range(2 * bins):
        if not len(hashes):
            break
        value = mix(hashes + np.uint64((step + 1) * 0xD1342543DE82EF95 % 2**64))
        chosen = (value % np.uint64(bins)).astype(np.int64) if step < bins else step - bins
        ranked = (np.uint64(step) << np.uint64(48)) | (value >> np.uint64(16))
        np.minimum.at(sketch, owner * bins + chosen, ranked)
        unfilled = (sketch.reshape(n_sets, bins) == _EMPTY).any(axis=1)[owner]
        hashes, owner = hashes[unfilled], owner[unfilled]
    return sketch.reshape(n_sets, bins)


def sketched(docs: DataFrame, n_words: int, threshold: float) -> DataFrame:
    """`(doc_id, n_shingles, set_id, bands)`: size and 128-bit digest of each text's set, and its band keys."""
    rows, bands = band_shape(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in slices(batches):
            hashes, bounds = shingles(batch["text"], n_words)
            sketches = fast_sketches(hashes, bounds, rows * bands).reshape(-1, bands, rows)
            keys = np.zeros(sketches.shape[:2], np.uint64)
            for k in range(rows):
                keys = mix(keys + sketches[:, :, k] + salts)
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(hashes, out=sums[0, 1:])
            np.cumsum(mix(hashes), out=sums[1, 1:])
            digest = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T.copy()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([d.tobytes() for d in digest], pa.binary()),
                list_array(keys.view(np.int64).ravel(), np.arange(len(keys) + 1) * bands, pa.int64()),
            ], ["doc_id", "n_shingles", "set_id", "bands"])

    schema = "doc_id long, n_shingles long, set_id binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def shingle_sets(docs: DataFrame, n_words: int) -> DataFrame:
    """Every text's distinct shingle hashes, with the other columns of `docs` kept."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingles(batch["text"], n_words)
            kept = batch.drop_columns(["text"])
            column = list_array(hashes.view(np.int64), bounds, pa.int64())
            yield pa.RecordBatch.from_arrays([*kept.columns, column], [*kept.schema.names, "shingles"])

    rest = docs.drop("text").schema
    return docs.mapInArrow(expand, rest.add("shingles", ArrayType(LongType())))


def _forest(ids: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by pairs of `left` and `right` rows at or over the threshold.

    Searches breadth first, so two sets that are already joined are not compared again.
    """
    sizes = np.diff(bounds)
    _, shared, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[shared]
    owner = np.repeat(np.arange(len(ids)), sizes)[column >= 0]
    column = column[column >= 0]
    bits = np.zeros((len(ids), int((counts > 1).sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    waiting, links = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        frontier = [root] if waiting[root] else []
        waiting[root] = False
        while frontier:
            at = frontier.pop()
            others = np.flatnonzero(waiting & ((left[at] & right) | (right[at] & left)))
            others = others[(100 * np.minimum(sizes[others], sizes[at]) >= percent * np.maximum(sizes[others], sizes[at]))]
            common = np.bitwise_count(bits[others] & bits[at]).sum(axis=1, dtype=np.int64)
            near = others[100 * common >= percent * (sizes[others] + sizes[at] - common)]
            links += [(int(ids[at]), int(ids[other])) for other in near]
            waiting[near] = False
            frontier += near.tolist()
    return links


def near_duplicates(docs: DataFrame, n_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The near-duplicate component of every row of `docs(doc_id, text)`.

    Returns `(doc_id, n_shingles, component_id, kept)`. Two documents are
    linked if their shingle sets have a Jaccard similarity of at least
    `threshold` (in whole percents); `component_id` is the smallest doc_id
    reachable over links, and `kept` marks the document that has it as its own.
    A text that is null or has no words has no shingles and no links. Rows
    that repeat a doc_id are treated alike. Other columns are ignored. An
    empty table gives an empty result.
    """
    percent = round(100 * threshold)
    sketches = stored(sketched(docs, n_words, percent / 100), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    classes = stored(classes, "classes")
    leaders = sketches.join(classes, (sketches.doc_id == classes.class_id) & (sketches.set_id == classes.set_id), "left_semi")

    entries = leaders.dropDuplicates(["doc_id"]).select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = entries.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("top"))
    buckets = buckets.where("a < top").drop("top")
    groups = connected(entries.join(buckets, ["band", "key"]).select("a", F.col("doc_id").alias("b")), "candidates")
    groups = stored(groups, "groups")

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    members = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    members = broadcast_if_small(stored(members, "members"))  # spares a shuffle of all texts
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(members, "id").dropDuplicates(["id"])
    copies = shingle_sets(texts, n_words).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    paired = copies.select("id", "shingles", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["shingles"].combine_chunks()
        block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        links = _forest(table["id"].to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy(), block == low, block == high, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = paired.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long")
    components = connected(links, "links").withColumnRenamed("id", "class_id")

    classed = sketches.drop("bands").join(classes, "set_id", "left").join(components, "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    component = F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id"))
    return classed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of `documents` at 3-word shingles and a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), n_words=3, threshold=0.85)
