"""ISO 8601 parsing and formatting, independent of the session time zone."""

from __future__ import annotations

import pytest

from quire.operators.timestamps import format_timestamps, parse_timestamps

# Made-up timestamps for the test, many deliberately malformed.
PARSE = [
    ("2008-03-01T13:00:00+01:00", 1204372800000),
    ("2008-03-01T12:00:00Z", 1204372800000),
    ("2008-03-01T06:30:00-05:30", 1204372800000),
    ("2008-03-01T17:45:00+05:45", 1204372800000),
    ("2008-03-01", None),
    ("2008-03-01T12:00:00", None),
    ("2008-03-01T12:00:00.123Z", None),
    ("2008-03-01T13:00:00+0100", None),
    ("2008-02-30T12:00:00Z", None),
    ("2008-03-01T12:00:00Zjunk", None),
    (" 2008-03-01T12:00:00Z ", None),
    ("", None),
    (None, None),
]

FORMAT = [
    (0, "1970-01-01T00:00:00Z"),
    (-1, "1969-12-31T23:59:59Z"),
    (1204372800999, "2008-03-01T12:00:00Z"),
    (1710037800000, "2024-03-10T02:30:00Z"),
    (-2208988800001, "1899-12-31T23:59:59Z"),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_parse(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(PARSE, "stamped string, want long")
        rows = parse_timestamps(df, "stamped").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.stamped, r.epoch_ms) for r in rows] == [(s, w) for s, w in PARSE]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_format(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(FORMAT, "ms long, want string")
        rows = format_timestamps(df, "ms").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.ms, r.iso) for r in rows] == FORMAT
