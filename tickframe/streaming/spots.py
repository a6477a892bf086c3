"""Hourly spot bars maintained from a stream of spot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.timecols import hour_start
from tickframe.plans.incremental import BatchStore
from tickframe.streaming.feeds import run

KEY = ["ccy_pair", "hour_start"]
BAR_COLUMNS = ["ccy_pair", "hour_start", "open", "high", "low", "close", "n_spots"]


def start_bars_stream(spark: SparkSession, spots: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Hourly open/high/low/close per pair.

    Each micro-batch stores the bars of its own rows, with the first and last
    quote times; :func:`current_bars` merges them. So a spot counts however late
    it lands, and no state is kept between batches.
    """
    rows = spots.where(F.col("ccy_pair").isNotNull() & F.col("timestamp").isNotNull() & F.col("spot_mid_rate").isNotNull())
    store = BatchStore(spark, f"{output}/bars")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        quote = F.struct("timestamp", "spot_mid_rate")
        bars = batch.groupBy("ccy_pair", hour_start("timestamp").alias("hour_start")).agg(
            F.min(quote).alias("first"), F.max(quote).alias("last"), F.max("spot_mid_rate").alias("high"), F.min("spot_mid_rate").alias("low"), F.count(F.lit(1)).alias("n_spots")
        )
        store.put(batch_id, bars)
        store.commit(batch_id)

    return run(rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint), trigger_once)


def current_bars(spark: SparkSession, output: str) -> DataFrame:
    """The bars of everything that has landed so far."""
    merged = (
        BatchStore(spark, f"{output}/bars")
        .committed()
        .groupBy(*KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n_spots").alias("n_spots"))
    )
    return merged.withColumns({"open": F.col("first.spot_mid_rate"), "close": F.col("last.spot_mid_rate")}).select(*BAR_COLUMNS)
