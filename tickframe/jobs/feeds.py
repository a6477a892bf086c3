"""Feed analytics and data-quality jobs over a folder of market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import prices, quality, snapshots, spots
from tickframe.session import new_work_dir
from tickframe.sources.parquet import load_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def securities_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows and distinct securities per currency pair."""
    return prices.securities_per_pair(_t(spark, folder, "fx_prices"))


def approx_distinct_securities_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows and estimated distinct securities per pair."""
    return prices.approx_securities_per_pair(_t(spark, folder, "fx_prices"))


def approx_price_quantiles_per_pair_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and p99 price per pair and day."""
    return prices.approx_price_quantiles(_t(spark, folder, "fx_prices"))


def approx_top_securities(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequently priced securities."""
    return prices.top_securities(_t(spark, folder, "fx_prices"))


def price_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays of prices per pair and day."""
    return prices.late_arrivals(_t(spark, folder, "fx_prices"))


def price_sample_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """About one percent of price rows per pair, at least one each."""
    return prices.stratified_sample(_t(spark, folder, "fx_prices"))


def price_bad_tick_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that look like bad ticks against their security's profile."""
    return prices.bad_ticks(_t(spark, folder, "fx_prices"))


def latest_spot_per_pair_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly closing spot per pair."""
    return spots.latest_per_pair_hour(_t(spark, folder, "fx_spots"))


def spot_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly open, high, low and close spot rates per pair."""
    return spots.hourly_bars(_t(spark, folder, "fx_spots"))


def spot_coverage_per_pair_day(spark: SparkSession, folder: str) -> DataFrame:
    """Spots and covered clock hours per pair and day."""
    return spots.coverage_per_day(_t(spark, folder, "fx_spots"))


def spot_duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair instants with disagreeing spot rows."""
    return spots.duplicate_conflicts(_t(spark, folder, "fx_spots"))


def spot_hourly_asof_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The matched spot of every pair at every whole hour of its span."""
    return spots.hourly_asof_grid(_t(spark, folder, "fx_spots"))


def spot_hourly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Gated rolling stdev of hourly closing spot rates per pair."""
    return spots.hourly_close_volatility(_t(spark, folder, "fx_spots"))


def spot_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily spot returns between currency pairs."""
    return spots.return_correlation(_t(spark, folder, "fx_spots"))


def snapshot_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot (security, time) groups with repeats, exact or conflicting."""
    return snapshots.duplicate_audit(_t(spark, folder, "quote_snapshots"))


def snapshot_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks in each security's hourly snapshots."""
    return snapshots.gap_report(_t(spark, folder, "quote_snapshots"))


def snapshot_contiguous_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal exactly-hourly runs of each security's snapshots."""
    return snapshots.contiguous_runs(_t(spark, folder, "quote_snapshots"))


def snapshot_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's snapshots on a complete hourly grid."""
    return snapshots.hourly_grid(_t(spark, folder, "quote_snapshots"))


def ccy_rules_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule row with its first problem."""
    return quality.audit_rules(_t(spark, folder, "ccy_rules"), _t(spark, folder, "fx_prices"))


def _quarantine(spark: SparkSession, rows: DataFrame, reason, name: str, output: str | None) -> DataFrame:
    output = output or new_work_dir(spark, name)
    clean, bad = quality.split_checked(rows, reason)
    clean.write.mode("overwrite").parquet(f"{output}/clean")
    bad.write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


def price_validation_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write clean prices (repeats once) and the quarantine; return the
    quarantined rows with reasons."""
    rows = _t(spark, folder, "fx_prices")
    return _quarantine(spark, rows, quality.price_reason(rows), "price_quarantine", output)


def snapshot_validation_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write clean snapshots (repeats once) and the quarantine; return the
    quarantined rows with reasons."""
    rows = _t(spark, folder, "quote_snapshots")
    return _quarantine(spark, rows, quality.snapshot_reason(rows), "snapshot_quarantine", output)
