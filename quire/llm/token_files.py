"""Token-id files: one concatenated id array each, with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents as one little-endian array of
2-byte ids (4-byte ids for larger vocabularies), then two Elias-Fano
sequences: the end of each document in the array, and the document ids. A
non-decreasing sequence of n numbers up to m takes about 2 + log2(m / n) bits
a number; `select(i)` gives any boundary from the bits, with no 64-bit table.
The last 24 bytes state the sizes of the parts.

Files are written where the tasks run, under a name of their own, and renamed
when they are complete, so a repeated or lost task leaves no half-written
file. The folder may be on any file system that pyarrow opens by its address.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table
from quire.llm.text_arrays import slices
from quire.llm.tokens import piece_tokenizer
from quire.workspace import fresh_dir

_SAMPLE = 512  # every so many numbers, the position of the upper bit is kept for select
_HEAD = np.dtype([("n", "<u8"), ("low_bits", "<u8"), ("low_bytes", "<u8"), ("high_bytes", "<u8")])
READ_IDS = 2_000_000


class EliasFano:
    """A non-decreasing sequence of non-negative numbers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self._low, self._high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self._samples: np.ndarray | None = None

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        n, top = len(numbers), int(numbers[-1]) if len(numbers) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        numbers = numbers.astype(np.uint64)
        bits = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel()).tobytes(), np.packbits(high).tobytes())

    def to_bytes(self) -> bytes:
        head = np.array([(self.n, self.low_bits, len(self._low), len(self._high))], _HEAD)
        return head.tobytes() + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = map(int, np.frombuffer(data, _HEAD, 1)[0])
        at = _HEAD.itemsize
        return cls(n, low_bits, data[at : at + low], data[at + low : at + low + high])

    def _with_low(self, first: int, high: np.ndarray) -> np.ndarray:
        start, size = first * self.low_bits, len(high) * self.low_bits
        bits = np.unpackbits(self._low[start // 8 : (start + size + 7) // 8])[start % 8 : start % 8 + size]
        powers = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return (high << self.low_bits) + bits.reshape(len(high), self.low_bits).astype(np.int64) @ powers

    def select(self, i: int) -> int:
        """The number at position `i`."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        if self._samples is None:
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)])
            self._samples = np.searchsorted(ones, np.arange(0, self.n, _SAMPLE), side="right") - 1
            self._before = ones[self._samples]
        byte, seen = int(self._samples[i // _SAMPLE]), int(self._before[i // _SAMPLE])
        while True:
            positions = np.flatnonzero(np.unpackbits(self._high[byte : byte + _SAMPLE]))
            if i < seen + len(positions):
                high = 8 * byte + int(positions[i - seen]) - i
                return int(self._with_low(i, np.array([high]))[0])
            byte, seen = byte + _SAMPLE, seen + len(positions)

    def to_numpy(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self._high))[: self.n] - np.arange(self.n)
        return self._with_low(0, high)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode `docs(doc_id, text)` and write the ids, each document ended by `end_id`, in doc_id order.

    Returns a row for each file: `(file, first_id, n_docs, n_ids)`, where
    `first_id` counts the ids in the files before it. A null or empty text is
    its end id alone, a null doc_id comes first, repeated rows are written as
    often as they occur, and other columns are ignored. An empty table writes
    no file.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_tokenizer(tokenizer)
        width = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
        store, path = _open_folder(folder)
        name = f"ids-{TaskContext.get().partitionId():06d}.bin"
        owner, sizes, out = [], [], None
        for batch in slices(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            if out is None:
                store.create_dir(path, recursive=True)
                unfinished = f"{path}/_{name}-{uuid.uuid4().hex}"
                out = store.open_output_stream(unfinished)
            out.write(ids.astype(width).tobytes())
            owner.append(batch["doc_id"].to_numpy(zero_copy_only=False) if not batch["doc_id"].null_count else np.array([np.iinfo(np.int64).min if i is None else i for i in batch["doc_id"].to_pylist()]))
            sizes.append(np.diff(bounds))
        if out is None:
            return
        owner, ends = np.concatenate(owner), np.cumsum(np.concatenate(sizes))
        present = owner > np.iinfo(np.int64).min
        least = int(owner[present][0]) if present.any() else 0
        codes = np.where(present, owner - least + 1, 0)  # 0 stands for a null
        parts = [EliasFano.encode(ends).to_bytes(), EliasFano.encode(codes).to_bytes()]
        for part in parts:
            out.write(part)
        out.write(np.array([len(parts[0]), len(parts[1]), least], "<i8").tobytes())
        out.close()
        store.move(unfinished, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(ends)], "n_ids": [int(ends[-1])], "width": [width.itemsize]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, "file string, n_docs long, n_ids long, width long").collect())
    before = np.cumsum([0, *(f.n_ids for f in files)]).tolist()
    rows = [(f.file, first, f.n_docs, f.n_ids, f.width) for f, first in zip(files, before)]
    return spark.createDataFrame(rows, "file string, first_id long, n_docs long, n_ids long, width long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents in token files: `(doc_id, start, ids)`.

    `files` is what `write_token_files` returned. `start` counts the ids of
    all documents before, over all files; `ids` are little-endian unsigned
    32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{file['file']}") as source:
                size = source.size()
                sizes = np.frombuffer(source.read_at(24, size - 24), "<i8")
                ends_size, codes_size, least = map(int, sizes)
                ends = EliasFano.from_bytes(source.read_at(ends_size, size - 24 - codes_size - ends_size)).to_numpy()
                codes = EliasFano.from_bytes(source.read_at(codes_size, size - 24 - codes_size)).to_numpy()
                bounds = np.concatenate([[0], ends])
                part = np.flatnonzero(np.diff(bounds[:-1] // READ_IDS, prepend=-1))
                for a, b in zip(part, [*part[1:], len(ends)]):
                    width = file["width"]
                    ids = np.frombuffer(source.read_at(int(bounds[b] - bounds[a]) * width, int(bounds[a]) * width), f"<u{width}").astype("<u4")
                    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(4 * (bounds[a : b + 1] - bounds[a])), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes[a:b] - 1 + least, mask=codes[a:b] == 0), pa.array(bounds[a:b] + file["first_id"]), texts.cast(pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def documents_in_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write `documents` as token files of a byte-level tokenizer with end id 0, and digest what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_dir(spark, "token-ids")
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, 0, folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
