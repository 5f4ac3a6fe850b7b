"""Timestamp normalisation of tables: ISO 8601 text to epoch milliseconds and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.timestamps import epoch_ms_to_iso, iso_to_epoch_ms


def parse_timestamps(df: DataFrame, text: str, out: str = "epoch_ms") -> DataFrame:
    """Add `out`, the epoch milliseconds of an ISO 8601 column; null where it does not parse."""
    return df.withColumn(out, iso_to_epoch_ms(text))


def format_timestamps(df: DataFrame, ms: str, out: str = "iso") -> DataFrame:
    """Add `out`, the UTC ISO 8601 text of an epoch-millisecond column."""
    return df.withColumn(out, epoch_ms_to_iso(ms))


def unparseable_timestamps(df: DataFrame, text: str) -> DataFrame:
    """Rows whose ISO 8601 column does not parse (null included), for quarantine."""
    return df.where(iso_to_epoch_ms(text).isNull())
