"""Streams over quote snapshots: gated rolling volatility and gap alerts.

Both keep a store of the snapshots received so far and, per micro-batch,
read and recompute only what the new rows can change:

* rolling volatility, keyed by (security, snapshot date): a row at ``t``
  changes the results of the dates from its own to that of ``t + (n - 1)``
  steps, and a date's results need the ``(n - 1)`` steps before it;
* gap alerts, keyed by (security, gap start): a new time ``t`` changes the
  gap starting at the time before it and the gap starting at ``t``. A small table
  of each security's first and last time per day gives the neighbours of a day,
  so that only days with new times are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.timecols import shift
from tickframe.operators.series import gated_rolling
from tickframe.plans import snapshots as snapshot_plans
from tickframe.plans.incremental import dates
from tickframe.plans.rolling import OUTPUT, QUOTES
from tickframe.sources.keyed_table import DividedTable, values_of
from tickframe.streaming.feeds import run

HOUR = dt.timedelta(hours=1)
BIG = dt.timedelta(days=3650)
#: Parts of the table of each security's days.
SECURITY_BUCKETS = 64


def _null_safe_semi(rows: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    renamed = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return rows.join(renamed, cond, "left_semi")


def start_rolling_stream(
    spark: SparkSession,
    snapshots: DataFrame,
    output: str,
    checkpoint: str,
    window: int = 20,
    step: dt.timedelta = HOUR,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep gated rolling stdevs current as snapshots stream in; a late row
    revises the rows after it. Read the result with :func:`rolling_result`."""
    span = step * (window - 1)
    store = DividedTable(spark, f"{output}/store", F.to_date("snap_time"))
    table = _rolling_table(spark, output)
    dates_reached = dates("snap_time", after=span).alias("snap_date")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store.write(batch_id, batch.where(F.col("snap_time").isNotNull()))
        touched = fresh.select("security_id", dates_reached).distinct()

        def recompute(keys: DataFrame) -> DataFrame:
            # Only the touched dates and the span before them are read.
            rows = store.current(values_of(keys, dates("snap_date", before=span)))
            placed = rows.select("*", dates_reached)
            needed = _null_safe_semi(placed, keys, ["security_id", "snap_date"])
            series = needed.withColumn("_series", F.struct("security_id", "snap_date"))
            out = gated_rolling(
                series.select("_series", "snap_date", "security_id", "snap_time", *QUOTES),
                "_series",
                "snap_time",
                QUOTES,
                window,
                step,
                tiebreak=QUOTES,
                split_every=BIG,
            )
            return out.where(F.to_date("snap_time") == F.col("snap_date")).select("snap_date", *OUTPUT)

        table.write(batch_id, recompute, touched)

    return run(snapshots.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint), trigger_once)


def _rolling_table(spark: SparkSession, output: str) -> DividedTable:
    return DividedTable(spark, f"{output}/table", F.col("snap_date"), ["security_id", "snap_date"])


def rolling_result(spark: SparkSession, output: str) -> DataFrame:
    return _rolling_table(spark, output).current().select(*OUTPUT)


def _times_around(rows: DataFrame, days: DataFrame, touched: DataFrame) -> DataFrame:
    """All times of the ``touched`` days of each security, the last time before
    each such day and the first after it. ``days`` holds the first and last time
    per security and day, in one or more rows."""
    own = rows.withColumn("day", F.to_date("snap_time")).join(touched, ["security_id", "day"], "left_semi")
    by_day = Window.partitionBy("security_id").orderBy("day")
    beside = (
        days.join(touched.select("security_id").distinct(), "security_id", "left_semi")
        .groupBy("security_id", "day")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("beside", F.array(F.lag("last").over(by_day), F.lead("first").over(by_day)))
        .join(touched, ["security_id", "day"], "left_semi")
        .select("security_id", F.explode("beside").alias("snap_time"))
    )
    return own.select("security_id", "snap_time").unionByName(beside.where(F.col("snap_time").isNotNull()))


def start_gap_alert_stream(
    spark: SparkSession, snapshots: DataFrame, output: str, checkpoint: str, step: dt.timedelta = HOUR, trigger_once: bool = True
) -> StreamingQuery:
    """Raise, split or withdraw gap alerts as snapshots stream in. Read the
    current alerts with :func:`gap_alerts`."""
    store = DividedTable(spark, f"{output}/store", F.to_date("snap_time"))
    bucket = F.pmod(F.xxhash64("security_id"), F.lit(SECURITY_BUCKETS))
    days = DividedTable(spark, f"{output}/days", bucket)
    table = _gap_table(spark, output)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store.write(batch_id, batch.where(F.col("security_id").isNotNull() & F.col("snap_time").isNotNull()))
        ends = fresh.groupBy("security_id", F.to_date("snap_time").alias("day")).agg(F.min("snap_time").alias("first"), F.max("snap_time").alias("last"))
        touched_days = days.write(batch_id, ends)
        rows = store.current(values_of(touched_days, F.col("day")))
        around = _times_around(rows, days.current(values_of(touched_days, bucket)), touched_days)
        times = snapshot_plans.with_previous_time(snapshot_plans.distinct_times(around))
        new_times = fresh.select("security_id", "snap_time").distinct()
        with_prev = times.join(new_times, ["security_id", "snap_time"], "left_semi")
        touched = with_prev.select("security_id", F.col("snap_time").alias("gap_after")).unionByName(
            with_prev.where(F.col("_prev").isNotNull()).select("security_id", F.col("_prev").alias("gap_after"))
        )

        def recompute(keys: DataFrame) -> DataFrame:
            gaps = snapshot_plans.gaps_from_previous(times, step)
            return gaps.join(keys, ["security_id", "gap_after"], "left_semi")

        table.write(batch_id, recompute, touched)

    return run(snapshots.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint), trigger_once)


def _gap_table(spark: SparkSession, output: str) -> DividedTable:
    return DividedTable(spark, f"{output}/table", F.to_date("gap_after"), ["security_id", "gap_after"])


def gap_alerts(spark: SparkSession, output: str) -> DataFrame:
    return _gap_table(spark, output).current()
