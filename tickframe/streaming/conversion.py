"""Continuous price conversion and live conversion counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.plans import fx
from tickframe.plans.incremental import IncrementalConversion
from tickframe.streaming.feeds import run

HOUR = dt.timedelta(hours=1)
PRICE_COLUMNS = ["timestamp", "security_id", "price", "ccy_pair", "received_at"]
SPOT_COLUMNS = ["timestamp", "ccy_pair", "spot_mid_rate", "received_at"]


def tagged_union(prices: DataFrame, spots: DataFrame) -> DataFrame:
    """Both streams as one, with ``_src`` telling them apart."""
    p = prices.select(
        F.lit("p").alias("_src"), *PRICE_COLUMNS, F.lit(None).cast("double").alias("spot_mid_rate")
    )
    s = spots.select(
        F.lit("s").alias("_src"),
        "timestamp",
        F.lit(None).cast("string").alias("security_id"),
        F.lit(None).cast("double").alias("price"),
        "ccy_pair",
        "received_at",
        "spot_mid_rate",
    )
    return p.unionByName(s)


def split_union(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The price and the spot rows of a :func:`tagged_union` batch."""
    return (
        batch.where(F.col("_src") == "p").select(*PRICE_COLUMNS),
        batch.where(F.col("_src") == "s").select(*SPOT_COLUMNS),
    )


def start_conversion_stream(
    spark: SparkSession,
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    output: str,
    checkpoint: str,
    per_row: bool = True,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Convert prices as price and spot rows stream in. Each micro-batch
    recomputes the (pair, instant) keys it can change, so a spot that lands
    after its prices still revises them. Read the result with
    :func:`conversion_result`."""
    state = IncrementalConversion(spark, output, rules, per_row=per_row)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new_prices, new_spots = split_union(batch)
        state.apply(batch_id, new_prices, new_spots)

    writer = tagged_union(prices, spots).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def conversion_result(spark: SparkSession, output: str, rules: DataFrame, per_row: bool = True) -> DataFrame:
    return IncrementalConversion(spark, output, rules, per_row=per_row).current()


def start_live_counts_stream(
    spark: SparkSession,
    prices: DataFrame,
    spots: DataFrame,
    rules: DataFrame,
    output: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Convert prices with the spots that had arrived by their own arrival.

    What had arrived is told by ``received_at``, so a spot read after a price
    that it preceded still revises it. Count the results with
    :func:`live_counts`."""
    state = IncrementalConversion(spark, output, rules, per_row=True, as_received=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch_id, *split_union(batch))

    writer = tagged_union(prices, spots).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def live_counts(spark: SparkSession, output: str, rules: DataFrame) -> DataFrame:
    """Per pair: conversions so far, converted and failed."""
    rows = IncrementalConversion(spark, output, rules, per_row=True, as_received=True).current()
    return rows.groupBy("ccy_pair").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("conversion_applied"), 1)).alias("n_applied"),
        F.count(F.when(F.col("error_message") == fx.NO_FACTOR, 1)).alias("n_no_factor"),
        F.count(F.when(F.col("error_message") == fx.NO_SPOT, 1)).alias("n_no_spot"),
    )
