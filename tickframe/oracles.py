"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state,
collected by job name. Each job module keeps its SQL beside its code; views
carry the table names (``fx_prices``, ``fx_spots``, ...)."""

from __future__ import annotations

from tickframe.jobs import feeds_sql, fx_sql, rolling_sql


def oracle_queries() -> dict[str, str]:
    return {
        "fx_adjust_prices": fx_sql.ADJUSTED_PRICES_SQL,
        "fx_adjust_prices_per_row": fx_sql.ADJUSTED_PRICES_PER_ROW_SQL,
        "spot_asof_match": fx_sql.SPOT_ASOF_MATCH_SQL,
        "spot_interval_candidates": fx_sql.SPOT_INTERVAL_CANDIDATES_SQL,
        "rule_lookup": fx_sql.RULE_LOOKUP_SQL,
        "price_dedup_per_instant": fx_sql.PRICES_PER_INSTANT_SQL,
        "fx_adjust_as_received": fx_sql.ADJUSTED_AS_RECEIVED_SQL,
        "fx_late_spot_restatement": fx_sql.LATE_SPOT_RESTATEMENT_SQL,
        "fx_adjust_tolerance_sweep": fx_sql.TOLERANCE_SWEEP_SQL,
        "fx_conversion_daily_summary": fx_sql.CONVERSION_DAILY_SUMMARY_SQL,
        "pairs_most_missing_spots": fx_sql.PAIRS_MOST_MISSING_SPOTS_SQL,
        "spot_age_histogram": fx_sql.SPOT_AGE_HISTOGRAM_SQL,
        "spot_window_summary": fx_sql.SPOT_WINDOW_SUMMARY_SQL,
        "fx_unmatched_pairs": fx_sql.UNMATCHED_PAIRS_SQL,
        "converted_price_end_of_day": fx_sql.END_OF_DAY_MARKS_SQL,
        "converted_price_hourly_volatility": fx_sql.CONVERTED_HOURLY_VOLATILITY_SQL,
        "converted_price_daily_volatility": fx_sql.CONVERTED_DAILY_VOLATILITY_SQL,
        "csv_sink_roundtrip": fx_sql.ADJUSTED_PRICES_SQL,
        "fx_adjust_upsert": fx_sql.ADJUSTED_PRICES_SQL,
        "fx_adjust_daily_backfill": fx_sql.DAILY_ADJUSTED_PRICES_SQL,
        "price_feed_scan": fx_sql.PRICE_FEED_SQL,
        "spot_feed_scan": fx_sql.SPOT_FEED_SQL,
        "securities_per_pair": feeds_sql.SECURITIES_PER_PAIR_SQL,
        "price_late_arrivals": feeds_sql.LATE_ARRIVALS_SQL,
        "latest_spot_per_pair_hour": feeds_sql.LATEST_SPOT_PER_HOUR_SQL,
        "spot_hourly_bars": feeds_sql.HOURLY_BARS_SQL,
        "spot_coverage_per_pair_day": feeds_sql.COVERAGE_PER_DAY_SQL,
        "spot_duplicate_conflicts": feeds_sql.SPOT_CONFLICTS_SQL,
        "spot_hourly_asof_grid": feeds_sql.HOURLY_ASOF_GRID_SQL,
        "spot_hourly_volatility": feeds_sql.SPOT_HOURLY_VOLATILITY_SQL,
        "spot_return_correlation": feeds_sql.SPOT_RETURN_CORRELATION_SQL,
        "snapshot_duplicate_audit": feeds_sql.SNAPSHOT_DUPLICATES_SQL,
        "snapshot_gap_report": feeds_sql.GAP_REPORT_SQL,
        "snapshot_contiguous_runs": feeds_sql.CONTIGUOUS_RUNS_SQL,
        "snapshot_hourly_grid": feeds_sql.HOURLY_GRID_SQL,
        "ccy_rules_audit": feeds_sql.RULES_AUDIT_SQL,
        "price_validation_quarantine": feeds_sql.PRICE_QUARANTINE_SQL,
        "snapshot_validation_quarantine": feeds_sql.SNAPSHOT_QUARANTINE_SQL,
    }
