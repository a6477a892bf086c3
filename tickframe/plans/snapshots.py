"""Snapshot series audits: repeats, gaps, contiguous runs, hourly grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timecols import floor_div, from_micros, hour_start, micros, micros_between, to_micros
from tickframe.operators.series import WEEK, carry_last

HOUR = dt.timedelta(hours=1)
KEY, TIME = "security_id", "snap_time"


def duplicate_audit(snapshots: DataFrame) -> DataFrame:
    """(security, time) groups with two or more rows: row count, distinct
    quote triples (NULLs equal) and whether they are exact copies."""
    return (
        snapshots.where(F.col(TIME).isNotNull())
        .groupBy(KEY, TIME)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct("bid", "mid", "ask")).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("kind", F.when(F.col("n_versions") == 1, "exact").otherwise("conflicting"))
    )


def distinct_times(snapshots: DataFrame) -> DataFrame:
    """Distinct (security, time) with the number of rows at each."""
    return (
        snapshots.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(KEY, TIME)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def with_previous_time(times: DataFrame, split_every: dt.timedelta = WEEK) -> DataFrame:
    """Add ``_prev``: the series' previous distinct time."""
    return carry_last(times.withColumn("_t", F.col(TIME)), KEY, TIME, "_t", "_prev", split_every, strict=True).drop("_t")


def gap_report(snapshots: DataFrame, step: dt.timedelta = HOUR, split_every: dt.timedelta = WEEK) -> DataFrame:
    """Each break of more than one ``step`` between consecutive distinct
    times of a security, with the whole steps missing."""
    return gaps_from_previous(with_previous_time(distinct_times(snapshots), split_every), step)


def gaps_from_previous(prev: DataFrame, step: dt.timedelta = HOUR) -> DataFrame:
    """Gap rows from distinct times carrying ``_prev`` (the time before)."""
    gap = micros_between("_prev", TIME)
    return prev.where(gap > F.lit(micros(step))).select(
        KEY,
        F.col("_prev").alias("gap_after"),
        F.col(TIME).alias("gap_before"),
        (gap / F.lit(1_000_000.0)).alias("gap_seconds"),
        (floor_div(gap, micros(step)) - 1).alias("missing_hours"),
    )


def contiguous_runs(snapshots: DataFrame, step: dt.timedelta = HOUR, split_every: dt.timedelta = WEEK) -> DataFrame:
    """Maximal runs of times exactly one ``step`` apart, per security."""
    prev = with_previous_time(distinct_times(snapshots), split_every)
    starts = prev.withColumn(
        "_start", F.when(F.coalesce(micros_between("_prev", TIME) != F.lit(micros(step)), F.lit(True)), F.col(TIME))
    )
    runs = carry_last(starts, KEY, TIME, "_start", "run_start", split_every)
    return runs.groupBy(KEY, "run_start").agg(
        F.max(TIME).alias("run_end"),
        F.count(F.lit(1)).alias("n_times"),
        F.sum("_rows").cast("long").alias("n_rows"),
    )


def hourly_grid(snapshots: DataFrame) -> DataFrame:
    """Every hour from each security's first to last snapshot hour, with
    the rows in it (0 when none)."""
    rows = snapshots.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
    per_hour = rows.groupBy(KEY, hour_start(TIME).alias("hour_start")).agg(F.count(F.lit(1)).alias("n_rows"))
    span = per_hour.groupBy(KEY).agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    h = micros(HOUR)
    grid = span.select(KEY, F.explode(F.sequence(to_micros("_lo"), to_micros("_hi"), F.lit(h))).alias("_h")).select(
        KEY, from_micros("_h").alias("hour_start")
    )
    return (
        grid.join(per_hour, [KEY, "hour_start"], "left")
        .select(KEY, "hour_start", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
        .withColumn("present", F.col("n_rows") > 0)
    )
