"""Parquet scans for market data.

Time columns come back as zone-less ``timestamp_ntz`` with microsecond
precision whatever the file stores: microsecond files load as they are, and
nanosecond files (as written by pandas by default) load through
``spark.sql.legacy.parquet.nanosAsLong`` as longs and are converted here.
Filters and projections stay declarative so Catalyst pushes them into the
scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickframe.functions.timecols import from_micros, micros, nanos_to_ntz, ntz_lit, time_literal

PRICE_COLUMNS = ("ccy_pair", "timestamp", "price")
SPOT_COLUMNS = ("ccy_pair", "timestamp", "spot_mid_rate")
SNAPSHOT_COLUMNS = ("snap_time", "security_id", "bid", "mid", "ask")


def _allow_nanos(spark: SparkSession) -> None:
    # Only changes how nanosecond timestamps load (long instead of an error).
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` with every time column as ``timestamp_ntz``."""
    return read_parquet_ntz(spark, f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet_ntz(spark: SparkSession, path: str, time_columns: Iterable[str] | None = None) -> DataFrame:
    """Read Parquet, turning nanosecond time columns into ``timestamp_ntz``.

    ``time_columns`` names the columns that hold times; by default every
    timestamp column, plus known time names stored as nanosecond longs.
    Fails (as Spark does) when the path does not exist.
    """
    _allow_nanos(spark)
    df = spark.read.parquet(path)
    if time_columns is None:
        time_columns = [
            f.name
            for f in df.schema.fields
            if f.dataType.typeName() in ("timestamp", "timestamp_ntz")
            or (isinstance(f.dataType, LongType) and f.name in _TIME_NAMES)
        ]
    return read_parquet_frame(df, time_columns)


_TIME_NAMES = {"timestamp", "received_at", "snap_time", "submitted_at"}


def read_prices(spark: SparkSession, path: str, extra: Iterable[str] = ()) -> DataFrame:
    """Price rows as ``ccy_pair, timestamp, price`` (plus ``extra`` columns)."""
    return read_parquet_ntz(spark, path).select(*PRICE_COLUMNS, *extra)


def read_spots(spark: SparkSession, path: str, extra: Iterable[str] = ()) -> DataFrame:
    """Spot rows as ``ccy_pair, timestamp, spot_mid_rate`` (plus ``extra``)."""
    return read_parquet_ntz(spark, path).select(*SPOT_COLUMNS, *extra)


def time_range_filter(df: DataFrame, column: str, low: dt.datetime, high: dt.datetime) -> Column:
    """``low <= column <= high`` written so it reaches the Parquet scan.

    For a nanosecond column (still a long before conversion) the bounds are
    compared as nanoseconds, so the filter is pushed down either way.
    """
    field = df.schema[column]
    if isinstance(field.dataType, LongType):
        lo = micros(low - dt.datetime(1970, 1, 1)) * 1000
        hi = micros(high - dt.datetime(1970, 1, 1)) * 1000 + 999
        return F.col(column).between(F.lit(lo), F.lit(hi))
    if field.dataType.typeName() == "timestamp":
        lo, hi = (F.timestamp_micros(F.lit(micros(t - dt.datetime(1970, 1, 1)))) for t in (low, high))
        return F.col(column).between(lo, hi)
    return F.col(column).between(ntz_lit(low), ntz_lit(high))


def read_snapshots_range(
    spark: SparkSession,
    path: str,
    start: str | dt.datetime,
    end: str | dt.datetime,
    lookback: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Snapshots with ``snap_time`` in ``[start - lookback, end]``.

    Bounds may be text such as ``2021-11-1 00:00:00``. The range filter is
    applied on the raw column so Parquet row groups outside it are skipped.
    """
    low = time_literal(start) - lookback
    high = time_literal(end)
    _allow_nanos(spark)
    raw = spark.read.parquet(path)
    narrowed = raw.where(time_range_filter(raw, "snap_time", low, high))
    return read_parquet_frame(narrowed, ("snap_time",)).select(*SNAPSHOT_COLUMNS)


def read_parquet_frame(df: DataFrame, time_columns: Iterable[str]) -> DataFrame:
    """Convert nanosecond-long time columns of an already-read frame."""
    wanted = set(time_columns)
    cols = []
    for field in df.schema.fields:
        if field.name in wanted and isinstance(field.dataType, LongType):
            cols.append(nanos_to_ntz(F.col(field.name)).alias(field.name))
        elif field.name in wanted and field.dataType.typeName() == "timestamp":
            # A cast would shift the time by the session's zone.
            cols.append(from_micros(F.unix_micros(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
