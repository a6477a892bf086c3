"""Backward as-of join with a tolerance, built from sorts and windows.

For each left row with key ``k`` and time ``t`` the match is the right row of
the same key with the latest time in ``(t - tolerance, t]``. Right rows that
share a key and time collapse first to the largest value struct (NULL fields
order first, so a single value column gives its highest non-NULL value). A
latest instant whose value is NULL still wins: there is no fallback to older
right rows.

Plan, chosen to hold at scale:

1. Right rows are reduced to one row per (key, time) with a map-side
   combined aggregate; left rows likewise to distinct (key, time) instants,
   so exact copies never reach the window.
2. Left and right instants are unioned and sorted once inside
   ``(key, time bucket)`` window partitions; a running ``last(..., ignorenulls)``
   carries the latest right instant forward. Buckets are shorter than the
   tolerance, so one busy hour of a hot key spreads over several tasks.
3. Only the last right instant of a bucket can matter to later ones. It is
   copied into those up to the next right instant, so a bucket starts with
   two copies at most, and both tables are scanned once.
4. The tolerance is applied last; per-row callers join the matched instants
   back on (key, time), which adaptive execution splits if one instant is hot.

No key-only join is used, so nothing is compared pairwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timecols import bucket_of, shift

HOUR = dt.timedelta(hours=1)
BUCKET = dt.timedelta(minutes=5)
MICROSECOND = dt.timedelta(microseconds=1)


def latest_right_instants(right: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """One row per (key, time) of ``right``: ``key, _rt, _rv`` where ``_rv``
    is the largest struct of ``values`` (NULL key or time rows dropped)."""
    valid = right.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    grouped = valid.groupBy(F.col(key).alias(key), F.col(time).alias("_rt"))
    if len(values) == 1:
        # A plain max stays in the hash aggregate; the struct is built after.
        v = values[0]
        return grouped.agg(F.max(v).alias(v)).select(key, "_rt", F.struct(v).alias("_rv"))
    return grouped.agg(F.max(F.struct(*[F.col(v) for v in values])).alias("_rv"))


def match_instants(
    instants: DataFrame,
    right_latest: DataFrame,
    key: str,
    time: str,
    tolerance: dt.timedelta = HOUR,
    bucket: dt.timedelta = BUCKET,
) -> DataFrame:
    """Attach ``_m = struct(_rt, _rv)`` (or NULL) to each left instant.

    ``bucket`` sets how finely each key's timeline is split over tasks; any
    width gives the same matches.

    ``instants`` should be distinct on (key, time); other columns ride
    along, and instants with a NULL key or time simply get no match.
    ``right_latest`` comes from :func:`latest_right_instants`: one row per
    (key, ``_rt``); all its other columns travel inside ``_m``.
    """
    carried = ["_rt"] + [c for c in right_latest.columns if c not in (key, "_rt")]
    match_type = right_latest.select(F.struct(*carried).alias("_m")).schema["_m"].dataType
    extra = [c for c in instants.columns if c not in (key, time)]
    left_rows = instants.select(
        F.col(key),
        F.col(time).alias("_t"),
        bucket_of(time, bucket).alias("_b"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(match_type).alias("_m"),
        *[F.col(c) for c in extra],
    )
    right_rows = spread_instants(right_latest, key, tolerance, bucket).select(
        F.col(key),
        F.col("_rt").alias("_t"),
        "_b",
        F.lit(0).alias("_kind"),
        F.struct(*carried).alias("_m"),
        *[F.lit(None).cast(instants.schema[c].dataType).alias(c) for c in extra],
    )
    # Right before left at equal times: a right row at t itself matches.
    running = (
        Window.partitionBy(key, "_b")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.last("_m", ignorenulls=True).over(running)
    merged = left_rows.unionByName(right_rows).withColumn("_m", latest).where(F.col("_kind") == 1)
    within = F.col("_m._rt") > shift(F.col("_t"), -tolerance)
    return merged.select(
        F.col(key),
        F.col("_t").alias(time),
        F.when(within, F.col("_m")).alias("_m"),
        *[F.col(c) for c in extra],
    )


def spread_instants(right_latest: DataFrame, key: str, tolerance: dt.timedelta, bucket: dt.timedelta) -> DataFrame:
    """``right_latest`` with ``_b``: each row in its own time bucket, and the last
    one of a bucket also in those after it, up to the next row or as far as
    ``tolerance`` reaches."""
    span = max(bucket, tolerance)
    following = F.lead("_rt").over(Window.partitionBy(key, bucket_of("_rt", span)).orderBy("_rt"))
    last = bucket_of(shift("_rt", tolerance - MICROSECOND), bucket)
    # Without a next row in its span, one in a later span still comes later.
    until = F.least(last, F.coalesce(bucket_of("_next", bucket), last))
    return right_latest.withColumn("_next", following).withColumn("_b", F.explode(F.sequence(bucket_of("_rt", bucket), until))).drop("_next")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    right_time: str | None = None,
    tolerance: dt.timedelta = HOUR,
    bucket: dt.timedelta = BUCKET,
    match_time: str = "match_time",
) -> DataFrame:
    """Every ``left`` row (none dropped or repeated) plus ``match_time`` and
    the ``values`` of its as-of match, NULL when there is none or when the
    left key or time is NULL."""
    right_time = right_time or time
    right_latest = latest_right_instants(right, key, right_time, values)
    instants = left.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time).distinct()
    matched = match_instants(instants, right_latest, key, time, tolerance, bucket).select(
        key, time, *matched_columns(values, match_time)
    )
    return left.join(matched, [key, time], "left").select(*left.columns, match_time, *values)


def matched_columns(values: Sequence[str], match_time: str = "match_time") -> list[Column]:
    """Flatten ``_m`` into ``match_time`` and the value columns."""
    return [F.col("_m._rt").alias(match_time)] + [F.col(f"_m._rv.{v}").alias(v) for v in values]
