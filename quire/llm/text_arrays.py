"""Words and byte hashes of whole batches of texts, as numpy arrays.

A batch of texts is seen as one array of UTF-8 bytes with the offsets of its
texts, so that words, shingles and windows of all texts are found by a few
array operations instead of a loop over words. All arithmetic on hashes is
modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000  # text handled at once; a longer text makes a slice of its own

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of about `SLICE_BYTES` of text, to bound memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and the offsets of the texts; a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs free of the bytes `between`), and each text's first word number."""
    inside = ~between[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of an array of bytes, from one running sum."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        if len(self._powers) <= len(data):
            steps = np.full(max(len(data), SLICE_BYTES + SLICE_BYTES // 8) + 1, _BASE, np.uint64)
            steps[0] = 1
            SpanHashes._powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = _BASE_INVERSE
            SpanHashes._inverses = np.cumprod(steps, dtype=np.uint64)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = (_LOWER_VALUE if fold_case else _BYTE_VALUE)[data]
        np.cumsum(values * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each span."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window of `length` bytes at every position that has one."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverses[:n])


def shingles(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's `n_words`-word shingles, A-Z lower-cased.

    Returns the hashes of all texts and each text's first position in them. A
    text of fewer words has one shingle, its whole sequence of words; a text
    without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, first = find_words(data, offsets)
    words = SpanHashes(data, fold_case=True).of(starts, ends)
    multipliers = mix(np.arange(1, n_words + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(0, len(words) - n_words + 1), np.uint64)
    for k in range(n_words if len(joined) else 0):
        joined += words[k : k + len(joined)] * multipliers[k]
    joined = mix(joined)
    sets = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= n_words:
            sets.append(np.unique(joined[begin : end - n_words + 1]))
        elif end > begin:
            short = (words[begin:end] * multipliers[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds


def list_array(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the bounds of its rows."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))
