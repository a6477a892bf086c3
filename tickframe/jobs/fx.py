"""Price-conversion jobs over a folder of market tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from tickframe.operators.lookup import lookup_join
from tickframe.plans import fx, history, prices as price_plans
from tickframe.session import new_work_dir
from tickframe.sources.csvio import read_csv_back, write_csv
from tickframe.sources.parquet import load_table, read_prices, read_spots

HOUR = dt.timedelta(hours=1)


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _inputs(spark: SparkSession, folder: str):
    prices = load_table(spark, folder, "fx_prices")
    spots = load_table(spark, folder, "fx_spots")
    rules = load_table(spark, folder, "ccy_rules")
    return prices, spots, rules


def fx_adjust_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Prices collapsed per pair and instant, converted with the latest spot
    under an hour old and the pair's rule, failures flagged."""
    prices = read_prices(spark, _path(folder, "fx_prices"))
    spots = read_spots(spark, _path(folder, "fx_spots"))
    rules = load_table(spark, folder, "ccy_rules")
    return fx.adjust_prices(prices, spots, rules)


def fx_adjust_prices_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """The conversion for every price row, keeping its security."""
    prices, spots, rules = _inputs(spark, folder)
    return fx.adjust_prices_per_row(prices.select("ccy_pair", "timestamp", "security_id", "price"), spots, rules)


def spot_asof_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every price row with the latest spot of its pair within the hour."""
    prices, spots, _ = _inputs(spark, folder)
    return fx.match_spots_per_row(prices.select("ccy_pair", "timestamp", "security_id", "price"), spots)


def spot_interval_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every price row with each spot of its pair from the preceding hour."""
    prices, spots, _ = _inputs(spark, folder)
    return fx.interval_candidates(prices.select("ccy_pair", "timestamp", "security_id", "price"), spots)


def rule_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every price row with its pair's conversion rule(s)."""
    prices, _, rules = _inputs(spark, folder)
    rows = prices.select("ccy_pair", "timestamp", "security_id", "price")
    return lookup_join(rows, rules.select(*fx.RULE_COLUMNS), "ccy_pair", "left").select(
        "ccy_pair", "timestamp", "security_id", "price", "convert_price", "conversion_factor"
    )


def price_dedup_per_instant(spark: SparkSession, folder: str) -> DataFrame:
    """One price per pair and instant (lowest non-NULL) with the row count."""
    return fx.collapse_prices(load_table(spark, folder, "fx_prices"))


def fx_adjust_as_received(spark: SparkSession, folder: str) -> DataFrame:
    """Per price row, the conversion a live feed would have produced using
    only spots that had arrived by the price's arrival."""
    prices, spots, rules = _inputs(spark, folder)
    return fx.adjust_prices_as_received(prices, spots, rules)


def fx_adjust_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each price row's conversion, with the period in which
    it was current, as spots arrived."""
    prices, spots, rules = _inputs(spark, folder)
    return history.version_history(prices, spots, rules)


def fx_late_spot_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Converted prices whose published result changes once late spots count."""
    prices, spots, rules = _inputs(spark, folder)
    return fx.late_spot_restatement(prices, spots, rules)


def fx_adjust_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair, conversion outcomes under 5, 15, 60 and 240 minute windows."""
    prices, spots, rules = _inputs(spark, folder)
    return fx.tolerance_sweep(prices, spots, rules)


def fx_conversion_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily conversion outcome counts per pair."""
    return fx.daily_summary(fx_adjust_prices(spark, folder))


def pairs_most_missing_spots(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pairs with most prices lacking a recent spot."""
    return fx.pairs_most_missing_spots(fx_adjust_prices(spark, folder))


def spot_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows per pair by whole minutes of matched spot age."""
    prices, spots, _ = _inputs(spark, folder)
    return fx.spot_age_minutes(prices, spots)


def approx_spot_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 matched spot age per pair."""
    return fx.spot_age_quantiles(spot_asof_match(spark, folder))


def spot_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per price row, count, range and mean of its pair's spots in the hour."""
    prices, spots, _ = _inputs(spark, folder)
    return fx.spot_window_summary(prices.select("ccy_pair", "timestamp", "security_id", "price"), spots)


def fx_unmatched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs quoted without a rule and rules never quoted."""
    prices, spots, rules = _inputs(spark, folder)
    return price_plans.unmatched_pairs(prices, rules, spots)


def converted_price_end_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's last converted price per day."""
    return price_plans.end_of_day_marks(fx_adjust_prices_per_row(spark, folder))


def converted_price_daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Gated 20-day rolling volatility of each security's daily converted close."""
    return price_plans.converted_daily_volatility(fx_adjust_prices_per_row(spark, folder))


def converted_price_hourly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Gated 20-hour rolling volatility of each security's converted price."""
    return price_plans.converted_hourly_volatility(fx_adjust_prices_per_row(spark, folder))


FX_OUTPUT_SCHEMA = StructType(
    [
        StructField("ccy_pair", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("new_price", DoubleType()),
        StructField("conversion_applied", BooleanType()),
        StructField("insufficient_data", BooleanType()),
        StructField("error_message", StringType()),
    ]
)


def run_fx_adjustment(
    spark: SparkSession,
    price_file: str,
    spot_file: str,
    rules_file: str,
    output: str,
    tolerance: dt.timedelta = HOUR,
    rules_sep: str = ",",
    per_row: bool = False,
) -> DataFrame:
    """The conversion from files to files: Parquet prices and spots, rules
    as CSV (or Parquet), ';'-delimited CSV out; with ``per_row`` a line for each
    price row. Missing inputs raise. Returns the output read back."""
    from tickframe.sources.csvio import read_rules_csv
    from tickframe.sources.parquet import read_parquet_ntz

    prices = read_prices(spark, price_file, extra=("security_id",) if per_row else ())
    spots = read_spots(spark, spot_file)
    if rules_file.endswith(".parquet"):
        rules = read_parquet_ntz(spark, rules_file)
    else:
        rules = read_rules_csv(spark, rules_file, rules_sep)
    adjusted = (fx.adjust_prices_per_row if per_row else fx.adjust_prices)(prices, spots, rules, tolerance)
    write_csv(adjusted, output)
    return read_csv_back(spark, output, adjusted.schema)


def csv_sink_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the conversion result as ';'-delimited CSV and read it back."""
    output = output or new_work_dir(spark, "fx_csv")
    write_csv(fx_adjust_prices(spark, folder), output)
    return read_csv_back(spark, output, FX_OUTPUT_SCHEMA)


def price_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price files as typed ``ccy_pair, timestamp, price`` rows."""
    return read_prices(spark, _path(folder, "fx_prices"))


def spot_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spot files as typed ``ccy_pair, timestamp, spot_mid_rate`` rows."""
    return read_spots(spark, _path(folder, "fx_spots"))




def fx_adjust_daily_backfill(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the conversion result with one folder per price date (NULL
    times in a folder of their own) in one pass; :func:`rebuild_fx_day`
    rebuilds a single date. Returns all folders read back."""
    from tickframe.jobs.rolling import read_daily

    output = output or new_work_dir(spark, "fx_daily")
    adjusted = fx_adjust_prices(spark, folder).withColumn("price_date", F.to_date("timestamp"))
    # An hour's rows meet in one task, so a date gets few files but many writers.
    adjusted.repartition("price_date", F.hour("timestamp")).write.mode("overwrite").partitionBy("price_date").parquet(output)
    return read_daily(spark, output, "price_date", fx.OUTPUT, adjusted.schema)


def rebuild_fx_day(spark: SparkSession, folder: str, output: str, day: dt.date | None) -> None:
    """Recompute one price date (``None``: the NULL-time rows) and replace
    only that date's folder. Spots from the hour before midnight count."""
    from tickframe.functions.timecols import ntz_lit

    prices = read_prices(spark, _path(folder, "fx_prices"))
    spots = read_spots(spark, _path(folder, "fx_spots"))
    rules = load_table(spark, folder, "ccy_rules")
    if day is None:
        prices = prices.where(F.col("timestamp").isNull())
        # NULL-time prices match no spot.
        spots = spots.where(F.lit(False))
    else:
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        prices = prices.where((F.col("timestamp") >= ntz_lit(lo)) & (F.col("timestamp") < ntz_lit(hi)))
        spots = spots.where((F.col("timestamp") > ntz_lit(lo - HOUR)) & (F.col("timestamp") < ntz_lit(hi)))
    # Written to the date's own folder, so a date without rows is emptied too.
    part = day or "__HIVE_DEFAULT_PARTITION__"
    fx.adjust_prices(prices, spots, rules).write.mode("overwrite").parquet(f"{output}/price_date={part}")


def fx_adjust_upsert(
    spark: SparkSession, folder: str, output: str | None = None, every: dt.timedelta = dt.timedelta(days=14)
) -> DataFrame:
    """Merge arrival batches (``every``-wide slices of ``received_at``) into
    a table keyed by pair and price time, resuming after the last committed
    batch when ``output`` already holds some. Returns the final table."""
    from tickframe.plans.incremental import upsert_by_arrival

    output = output or new_work_dir(spark, "fx_upsert")
    prices, spots, rules = _inputs(spark, folder)
    table = upsert_by_arrival(spark, prices, spots, rules, output, every)
    return table.select(*fx.OUTPUT)
