"""Zone-less time arithmetic on ``timestamp_ntz`` columns.

All helpers work in whole microseconds so results never depend on the
session time zone and never round through a double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def micros(delta: dt.timedelta) -> int:
    """A duration as a whole number of microseconds."""
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (long)."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), col_of(ts))


def from_micros(us: Column | str) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col_of(us), epoch_ntz())


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity (b > 0), as a long."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b)).cast("long")


def bucket_of(ts: Column | str, width: dt.timedelta) -> Column:
    """Index of the ``width``-wide bucket holding ``ts`` (long, floor)."""
    return floor_div(to_micros(ts), micros(width))


def floor_time(ts: Column | str, width: dt.timedelta) -> Column:
    """``ts`` truncated to a multiple of ``width`` since the epoch (ntz)."""
    w = micros(width)
    us = to_micros(ts)
    return from_micros(us - F.pmod(us, F.lit(w)))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the clock hour, keeping the zone-less type."""
    return floor_time(ts, dt.timedelta(hours=1))


def micros_between(t0: Column | str, t1: Column | str) -> Column:
    """``t1 - t0`` in whole microseconds (long)."""
    return F.timestamp_diff("MICROSECOND", col_of(t0), col_of(t1))


def shift(ts: Column | str, delta: dt.timedelta) -> Column:
    """``ts + delta`` on a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.lit(micros(delta)), col_of(ts))


def nanos_to_ntz(nanos: Column | str) -> Column:
    """Zone-less timestamp from nanoseconds since the epoch, dropping the
    sub-microsecond part (floor), computed in integers."""
    return from_micros(floor_div(col_of(nanos), 1000))


STRICT_TIME_TEXT = r"^\d{4}-\d{1,2}-\d{1,2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_time_text(text: Column | str) -> Column:
    """Read ``YYYY-M-D HH:MM:SS`` text (month and day of one or two digits,
    optional fraction, surrounding spaces ignored) as a zone-less timestamp.
    Anything else, including impossible dates, gives NULL."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(STRICT_TIME_TEXT), t.try_cast("timestamp_ntz"))


def time_literal(value: str | dt.datetime) -> dt.datetime:
    """A parameter time given as text (unpadded days allowed) or datetime."""
    if isinstance(value, dt.datetime):
        return value
    import re

    text = value.strip()
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", text)
    if not m:
        m2 = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text)
        if not m2:
            raise ValueError(f"not a time: {value!r}")
        return dt.datetime(int(m2[1]), int(m2[2]), int(m2[3]))
    frac = int((m[7] or "0").ljust(6, "0"))
    return dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]), frac)


def ntz_lit(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (built from text, so no zone applies)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
