"""Repeated byte strings across documents, by a radix sort of suffixes cut off at the threshold.

Two suffixes need to be told apart only through their first `length` bytes,
so they are sorted by most-significant-digit passes of eight bytes that drop a
suffix as soon as it is alone; the groups left after the last pass are exactly
the repeated windows.

Suffixes are dealt out before they are sorted. A window's anchor is the
smallest hash among its `ANCHOR`-byte substrings. Equal windows have equal
anchors, and neighbouring windows mostly share one, so a document is a short
list of runs of windows with the same anchor. The first shuffle finds anchors
that two documents hold, with a few bytes for each run; the second takes the
bytes of only those runs to the task that sorts them. Whole copies of a text
are found by a digest beforehand and take no part. Equal runs of one batch are
settled inside it and sent once, so that a passage held by many documents does
not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from quire.llm.tables import read_table, stored
from quire.llm.text_arrays import SpanHashes, list_array, slices, text_bytes

ANCHOR = 16
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType())]))


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, number of windows, anchor."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    size = min(ANCHOR, length)
    lowest, covered = SpanHashes(data).windows(size), 1
    while covered < length - size + 1:
        step = min(covered, length - size + 1 - covered)
        lowest, covered = np.minimum(lowest[: len(lowest) - step], lowest[step:]), covered + step
    new = np.ones(len(lowest), bool)
    new[1:] = lowest[1:] != lowest[:-1]
    edges = np.concatenate([offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])])
    new[edges[edges < len(new)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(lowest))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    whole = starts + length <= offsets[owner + 1]
    return owner[whole], starts[whole], counts[whole], lowest[starts[whole]]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans' bytes one after another, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


def _smallest(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document of its group (groups are numbered from 0)."""
    lowest = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, groups, docs)
    return lowest[groups]


def repeated_windows(data: np.ndarray, at: np.ndarray, group: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Which windows (positions `at` in `data`) also occur in the same group with a smaller document.

    Most-significant-digit radix sort: every pass sorts by the next eight
    bytes within the groups of equal windows so far.
    """
    repeated, alive = np.zeros(len(at), bool), np.arange(len(at))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    digits = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))
    for depth in range(0, length, 8):
        digit = digits[at[alive] + depth].astype(np.uint64)
        if length - depth < 8:
            digit >>= np.uint64(8 * (8 - length + depth))
        order = np.lexsort((digit, group))
        digit, group, alive = digit[order], group[order], alive[order]
        new = np.ones(len(alive), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        several = np.bincount(group, minlength=1)[group] > 1
        group, alive = group[several], alive[several]
        if not len(alive):
            return repeated
    _, group = np.unique(group, return_inverse=True)
    repeated[alive] = docs[alive] > _smallest(group, docs[alive])
    return repeated


def _shared_runs(docs: DataFrame, length: int, shards: int) -> DataFrame:
    """`(doc_id, runs)`: the numbers of each document's runs whose anchor another document may hold too."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch["doc_id"].to_numpy()
            owner, starts, _, anchor = anchor_runs(*text_bytes(batch["text"]), length)
            run = np.arange(len(owner)) - np.searchsorted(owner, owner)
            _, lead, group = np.unique(anchor, return_index=True, return_inverse=True)
            shared = (_smallest(group, ids[owner]) != -_smallest(group, -ids[owner])) if len(group) else group == 0
            open_runs = ~shared  # the others are settled here, and only on their way to their document
            open_runs[lead] = True
            shard = np.where(open_runs, anchor % np.uint64(shards), owner % shards).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            shard, tag = shard[order], (anchor // np.uint64(shards)).astype(np.uint32)[order]
            numbers, bounds = np.unique(shard, return_index=True)
            bounds = np.append(bounds, len(shard))
            state = (open_runs + 2 * shared).astype(np.int8)[order]
            yield pa.RecordBatch.from_arrays([
                pa.array(numbers, pa.int32()),
                list_array(ids[owner][order], bounds, pa.int64()),
                list_array(run[order].astype(np.int32), bounds, pa.int32()),
                list_array(tag.view(np.int32), bounds, pa.int32()),
                list_array(state, bounds, pa.int8()),
            ], ["shard", "doc_id", "run", "tag", "state"])

    def shared(table: pa.Table) -> pa.Table:
        ids, run, tag, state = (pc.list_flatten(table[c]).to_numpy() for c in ("doc_id", "run", "tag", "state"))
        known, asked = state >= 2, state % 2 == 1
        _, group = np.unique(tag[asked], return_inverse=True)
        found = known.copy()
        found[asked] |= _smallest(group, ids[asked]) != -_smallest(group, -ids[asked])
        ids, run = ids[found], run[found]
        order = np.lexsort((run, ids))
        own, bounds = np.unique(ids[order], return_index=True)
        return pa.table({"doc_id": pa.array(own, pa.int64()), "runs": list_array(run[order], np.append(bounds, len(run)), pa.int32())})

    rows = docs.mapInArrow(anchors, "shard int, doc_id array<long>, run array<int>, tag array<int>, state array<byte>")
    found = rows.groupBy("shard").applyInArrow(shared, "doc_id long, runs array<int>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _removed_windows(docs: DataFrame, length: int, shards: int) -> DataFrame:
    """`(doc_id, starts, counts)`: runs of windows of `docs(doc_id, text, copied)` that a smaller id has too."""

    def bytes_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch["doc_id"].to_numpy()
            data, offsets = text_bytes(batch["text"])
            owner, starts, counts, anchor = anchor_runs(data, offsets, length)
            first = np.searchsorted(owner, np.arange(len(ids) + 1))
            asked = batch["runs"]
            wanted = asked.flatten().to_numpy() + np.repeat(first[:-1], pc.fill_null(pc.list_value_length(asked), 0).to_numpy())
            chosen = np.zeros(len(owner) + 1, bool)
            chosen[np.minimum(wanted, len(owner))] = True
            chosen = np.flatnonzero(chosen[:-1])
            owner, starts, counts, anchor = owner[chosen], starts[chosen], counts[chosen], anchor[chosen]
            spans, bounds = _gather(data, starts, counts + length - 1)
            strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(bounds), pa.py_buffer(spans)])
            codes = pc.dictionary_encode(strings).indices.to_numpy()
            settled = ids[owner] > _smallest(codes, ids[owner])
            joined = np.zeros(len(owner), bool)  # settled runs that only prolong the one before
            joined[1:] = settled[1:] & settled[:-1] & (starts[1:] == starts[:-1] + counts[:-1])
            rows = np.flatnonzero(~joined)
            shard = np.where(settled, owner % shards, anchor % np.uint64(shards))[rows]
            yield pa.RecordBatch.from_arrays([
                pa.array(shard.astype(np.int32)),
                pa.array(ids[owner[rows]]),
                pa.array(starts[rows] - offsets[owner[rows]]),
                pa.array(np.add.reduceat(counts, rows) if len(rows) else counts),
                pa.array((anchor[rows] // np.uint64(shards)).astype(np.uint32).view(np.int32)),
                pc.if_else(pa.array(settled[rows]), None, strings.take(pa.array(rows))).cast(pa.binary()),
            ], ["shard", "doc_id", "start", "count", "tag", "bytes"])

    def sort(table: pa.Table) -> pa.Table:
        open_rows = pc.is_valid(table["bytes"])
        settled = table.filter(pc.invert(open_rows)).select(["doc_id", "start", "count"])
        table = table.filter(open_rows).combine_chunks()
        if not len(table):
            return settled
        docs, starts, counts, tag = (table[c].to_numpy() for c in ("doc_id", "start", "count", "tag"))
        strings = table["bytes"].combine_chunks()
        codes = pc.dictionary_encode(strings).indices.to_numpy()
        later = docs > _smallest(codes, docs)
        leads = np.flatnonzero(~later)
        _, group, sizes = np.unique(tag[leads], return_inverse=True, return_counts=True)
        leads, group = leads[sizes[group] > 1], group[sizes[group] > 1]
        kept = strings.take(pa.array(leads)).cast(pa.large_binary())
        bounds = np.frombuffer(kept.buffers()[1], np.int64)[: len(leads) + 1]
        data = np.frombuffer(kept.buffers()[2] or b"", np.uint8)
        number = np.repeat(np.arange(len(leads)), counts[leads])
        within = np.arange(len(number)) - np.repeat(np.cumsum(counts[leads]) - counts[leads], counts[leads])
        hit = repeated_windows(data, bounds[number] + within, group[number], docs[leads][number], length)
        number, within = number[hit], within[hit]
        new = np.ones(len(number), bool)
        new[1:] = (number[1:] != number[:-1]) | (within[1:] != within[:-1] + 1)
        head = np.flatnonzero(new)
        parts = {
            "doc_id": np.concatenate([docs[later], docs[leads][number[head]]]),
            "start": np.concatenate([starts[later], starts[leads][number[head]] + within[head]]),
            "count": np.concatenate([counts[later], np.diff(head, append=len(number))]),
        }
        return pa.concat_tables([settled, pa.table({k: pa.array(v, pa.int64()) for k, v in parts.items()})])

    shared = _shared_runs(docs.where("copied is null").select("doc_id", "text"), length, shards)
    asked = docs.join(shared, "doc_id", "left")  # with these columns and an outer join, it shares the caller's shuffle of the texts
    rows = asked.select("doc_id", "text", "copied", "runs").mapInArrow(bytes_of_runs, "shard int, doc_id long, start long, count long, tag int, bytes binary")
    removed = rows.groupBy("shard").applyInArrow(sort, "doc_id long, start long, count long")
    return removed.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))


def _later_copies(docs: DataFrame, length: int) -> DataFrame:
    """`(doc_id, copied)`: documents whose whole text of `length` bytes or more has a smaller id too."""
    digests = docs.where(F.octet_length("text") >= length).select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    firsts = digests.groupBy("h1", "h2").agg(F.min("doc_id").alias("copied"), F.max("doc_id").alias("last")).where("copied < last")
    return digests.join(firsts, ["h1", "h2"]).where("doc_id > copied").groupBy("doc_id").agg(F.min("copied").alias("copied"))


def remove_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Remove what `docs(doc_id, text, ...)` repeat from documents with smaller ids.

    Every byte covered by a string of `length` bytes that also starts in a
    document with a smaller doc_id is removed; all strings are judged on the
    given texts. Adds `kept_bytes`, the rest of the UTF-8 text, and
    `removed`, the maximal removed spans `(start, length)` in bytes, in order.
    With `whole_characters`, a character of which only some bytes are covered
    stays, so the rest of a valid text is valid too.
    A null text counts as empty, a text shorter than `length` stays whole, and
    rows that repeat a doc_id with the same text are treated alike. The other
    input columns are kept; an empty table gives an empty result.
    """
    given = {name: f"_given_{name}" for name in ("copied", "starts", "counts") if name in docs.columns}
    docs = docs.drop("kept_bytes", "removed").withColumnsRenamed(given)
    shards = 16 * max(8, docs.rdd.getNumPartitions())
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    copies = stored(_later_copies(texts, length), "copies")
    marked = docs.join(copies, "doc_id", "left")
    removed = _removed_windows(marked.select(F.col("doc_id").cast("long"), "text", "copied"), length, shards)
    found = marked.join(removed, "doc_id", "left")
    is_copy = F.col("copied").isNotNull()
    whole = F.octet_length("text").cast("long") - (length - 1)
    found = found.withColumn("starts", F.when(is_copy, F.array(F.lit(0).cast("long"))).otherwise(F.col("starts")))
    found = found.withColumn("counts", F.when(is_copy, F.array(whole)).otherwise(F.col("counts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            starts, counts = pc.list_flatten(batch["starts"]).to_numpy(), pc.list_flatten(batch["counts"]).to_numpy()
            sizes = pc.fill_null(pc.list_value_length(batch["starts"]), 0).to_numpy()
            starts = starts + np.repeat(offsets[:-1], sizes)
            depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + counts + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth[: len(data)]) > 0
            if whole_characters and len(data):
                leads = (data & 0xC0) != 0x80
                leads[offsets[:-1][offsets[:-1] < len(data)]] = True
                leads = np.flatnonzero(leads)
                gone = np.repeat(np.logical_and.reduceat(gone, leads), np.diff(leads, append=len(data)))
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            edge[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            last = gone.copy()
            last[:-1] &= ~gone[1:]
            last[offsets[1:][offsets[1:] > 0] - 1] |= gone[offsets[1:][offsets[1:] > 0] - 1]
            begin, end = np.flatnonzero(edge), np.flatnonzero(last) + 1
            bounds = np.searchsorted(begin, offsets)
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            owner = np.searchsorted(offsets, begin, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begin - offsets[owner]), pa.array(end - begin)], ["start", "length"])
            rest = batch.drop_columns(["starts", "counts"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, kept.cast(pa.binary()), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)],
                [*rest.schema.names, "kept_bytes", "removed"],
            )

    columns = found.select(*docs.columns, "starts", "counts")
    schema = StructType(list(docs.schema.fields)).add("kept_bytes", BinaryType()).add("removed", SPANS)
    return columns.mapInArrow(cut, schema).withColumnsRenamed({own: name for name, own in given.items()})


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text of `documents` after strings of 50 repeated bytes are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, 50).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
