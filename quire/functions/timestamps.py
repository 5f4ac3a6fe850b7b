"""ISO 8601 timestamps to epoch milliseconds and back, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds followed by `Z` or a `+hh:mm` / `-hh:mm` offset, nothing else.
ISO_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

_SECONDS_PER_DAY = 86_400
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31: the range a date can render.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def _floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity, exact for any bigint."""
    return ((a - F.pmod(a, F.lit(b))).cast("decimal(20,0)") / F.lit(b)).cast("bigint")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_epoch_ms(text: Column | str) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z of an ISO 8601 text, else null.

    Only `yyyy-MM-ddTHH:mm:ss` with `Z` or `±hh:mm` parses. Dates that do not
    exist (30 February), fractional seconds, `±hhmm`, surrounding spaces and
    trailing text give null instead of failing the job. The offset is applied
    by the parser, so the result does not depend on the session time zone.
    """
    t = _col(text)
    parsed = F.unix_millis(F.try_to_timestamp(t, F.lit(ISO_SECONDS_FORMAT)))
    return F.when(t.rlike(ISO_SECONDS_PATTERN), parsed)


def epoch_ms_to_iso(ms: Column | str) -> Column:
    """UTC text `yyyy-MM-ddTHH:mm:ssZ` of epoch milliseconds; null stays null.

    Milliseconds are dropped toward the past (-1 gives 1969-12-31T23:59:59Z).
    The text is built from whole days and seconds of the day in integer
    arithmetic, so no session time zone or daylight-saving gap can shift it.
    """
    m = _col(ms).cast("bigint")
    seconds = _floor_div(m, 1000)
    days = _floor_div(seconds, _SECONDS_PER_DAY)
    of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    hh = F.lpad(_floor_div(of_day, 3600).cast("string"), 2, "0")
    mi = F.lpad(_floor_div(F.pmod(of_day, F.lit(3600)), 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(of_day, F.lit(60)).cast("string"), 2, "0")
    in_range = days.between(_FIRST_DAY, _LAST_DAY)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.when(in_range, days).cast("int")).cast("string")
    return F.when(in_range, F.concat(day, F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, F.lit("Z")))
