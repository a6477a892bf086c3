"""Alerts for currency pairs whose spot feed went quiet while prices went on.

A price is stale when its pair has no spot in the hour before it. All stale
prices of a pair within one clock hour have the same latest spot, and it lies in an
earlier clock hour. So the stale prices are kept as a table of instants, the
spots as the latest time per pair and hour, and alerts are put together from
one small row per pair and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.timecols import hour_start
from tickframe.plans import fx
from tickframe.plans.incremental import BatchStore, IncrementalConversion
from tickframe.streaming.conversion import split_union, tagged_union
from tickframe.streaming.feeds import run


class StaleInstants(IncrementalConversion):
    """Per pair and time without a recent spot, the number of its prices."""

    def results(self, prices: DataFrame, spots: DataFrame) -> DataFrame:
        counted = prices.where(fx.has_pair_and_time()).groupBy("ccy_pair", "timestamp").agg(F.count(F.lit(1)).alias("n_prices"))
        matched = fx.match_spots(counted, spots, self.tolerance)
        return matched.where(F.col("spot_timestamp").isNull()).select("ccy_pair", "timestamp", "n_prices")


def start_staleness_stream(
    spark: SparkSession, prices: DataFrame, spots: DataFrame, output: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Raise, split or withdraw alerts as prices and spots stream in, late ones
    included. Read the current alerts with :func:`staleness_alerts`."""
    stale = StaleInstants(spark, output, rules=None)
    hours = BatchStore(spark, f"{output}/spot_hours")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new_prices, new_spots = split_union(batch)
        latest = new_spots.where(fx.has_pair_and_time()).groupBy("ccy_pair", hour_start("timestamp").alias("hour"))
        hours.put(batch_id, latest.agg(F.max("timestamp").alias("last_spot_time")))
        stale.apply(batch_id, new_prices, new_spots)

    writer = tagged_union(prices, spots).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def staleness_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Per pair and latest spot before the silence (NULL: none yet): the first
    and last time of its stale prices and their number."""
    stale = StaleInstants(spark, output, rules=None)
    spots = BatchStore(spark, f"{output}/spot_hours").upto(stale.table.last_committed())
    quiet = stale.current().groupBy("ccy_pair", hour_start("timestamp").alias("hour")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.sum("n_prices").alias("n")
    )
    latest = spots.groupBy("ccy_pair", "hour").agg(F.max("last_spot_time").alias("last_spot_time"))
    before = Window.partitionBy("ccy_pair").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = quiet.join(latest, ["ccy_pair", "hour"], "full_outer")
    return (
        hourly.withColumn("last_spot_time", F.max("last_spot_time").over(before))
        .where(F.col("n").isNotNull())
        .groupBy("ccy_pair", "last_spot_time")
        .agg(F.min("first").alias("first_stale_time"), F.max("last").alias("last_stale_time"), F.sum("n").alias("n_stale_prices"))
    )
