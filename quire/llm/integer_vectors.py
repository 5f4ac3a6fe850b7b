"""Vectors as whole numbers, so that products and distances are exact and alike on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

SCALE = 256
LARGEST_SQUARE = 2.0**53  # products of vectors with smaller squared lengths are exact in double precision


def integer_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """`table` with `vector` as integers floor(256 * x), and their number in a new first column `dim`.

    Rows whose vector is null, or holds a null or non-finite component, are
    left out; so are vectors with a squared integer length of 2**53 or more,
    whose products would not be exact.
    """
    others = [c for c in table.columns if c != vector]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[vector]
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            with np.errstate(over="ignore", invalid="ignore"):
                numbers = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), numbers**2, minlength=len(sizes))
            usable = column.is_valid().to_numpy(zero_copy_only=False) & (squares < LARGEST_SQUARE)  # false for nan
            kept = numbers[np.repeat(usable, sizes)].astype(np.int32)
            bounds = np.concatenate([[0], np.cumsum((ends - np.concatenate([[0], ends[:-1]]))[usable])])
            rest = batch.select(others).filter(pa.array(usable))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(kept))
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(bounds).astype(np.int32)), *rest.columns, lists], ["dim", *others, vector])

    schema = StructType().add("dim", IntegerType())
    for field in table.schema.fields:
        if field.name != vector:
            schema = schema.add(field)
    return table.select(*others, vector).mapInArrow(convert, schema.add(vector, ArrayType(IntegerType())))


def matrix(column: pa.ChunkedArray | pa.Array, n_rows: int) -> np.ndarray:
    """A list column of equal lengths as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, -1)
