"""DuckDB SQL stating what the rolling-volatility jobs return: one window
over each whole series, as opposed to the split windows of the Spark plans."""

from __future__ import annotations

SERIES = "PARTITION BY security_id ORDER BY snap_time, bid NULLS FIRST, mid NULLS FIRST, ask NULLS FIRST"


def gated_sql(source: str, window: int = 20, step_hours: int = 1) -> str:
    """Gated rolling stdevs over the rows of ``source`` (a table or query)."""
    span_us = (window - 1) * step_hours * 3_600_000_000
    frame = f"({SERIES} ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)"
    gate = f"(rn >= {window} AND date_diff('microsecond', lag_t, snap_time) = {span_us})"
    return f"""
SELECT security_id, snap_time, coalesce({gate}, false) AS is_contiguous,
       CASE WHEN {gate} THEN b END AS bid_stdev,
       CASE WHEN {gate} THEN m END AS mid_stdev,
       CASE WHEN {gate} THEN a END AS ask_stdev
FROM (
  SELECT security_id, snap_time,
         row_number() OVER ({SERIES}) AS rn,
         lag(snap_time, {window - 1}) OVER ({SERIES}) AS lag_t,
         stddev_samp(bid) OVER {frame} AS b,
         stddev_samp(mid) OVER {frame} AS m,
         stddev_samp(ask) OVER {frame} AS a
  FROM ({source}) WHERE snap_time IS NOT NULL
)"""


def report_sql(start: str, end: str, lookback_days: int = 7, window: int = 20) -> str:
    source = (
        f"SELECT * FROM quote_snapshots WHERE snap_time BETWEEN TIMESTAMP '{start}' - INTERVAL {lookback_days} DAY "
        f"AND TIMESTAMP '{end}'"
    )
    return f"SELECT * FROM ({gated_sql(source, window)}) WHERE snap_time BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"


ROLLING_REPORT_SQL = report_sql("2021-11-20 00:00:00", "2021-11-23 09:00:00")

ROLLING_FULL_HISTORY_SQL = gated_sql("SELECT * FROM quote_snapshots")

ROLLING_UNGATED_SQL = f"""
SELECT security_id, snap_time,
       CAST(least(row_number() OVER ({SERIES}), 20) AS INTEGER) AS n_in_frame,
       stddev_samp(bid) OVER ({SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bid_stdev,
       stddev_samp(mid) OVER ({SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mid_stdev,
       stddev_samp(ask) OVER ({SERIES} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ask_stdev
FROM quote_snapshots WHERE snap_time IS NOT NULL
"""


def _mid_gate(n: int) -> str:
    return (
        f"CASE WHEN row_number() OVER ({SERIES}) >= {n} AND date_diff('microsecond', lag(snap_time, {n - 1}) OVER ({SERIES}), snap_time)"
        f" = {(n - 1) * 3_600_000_000} THEN stddev_samp(mid) OVER ({SERIES} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END"
    )


ROLLING_MULTI_WINDOW_SQL = f"""
SELECT security_id, snap_time, {_mid_gate(5)} AS mid_stdev_5, {_mid_gate(20)} AS mid_stdev_20, {_mid_gate(60)} AS mid_stdev_60
FROM quote_snapshots WHERE snap_time IS NOT NULL
"""

SERIES_POSITION_SQL = f"""
SELECT security_id, snap_time, position, lag_snap_time,
       date_diff('microsecond', lag_snap_time, snap_time) / 1000000.0 AS span_seconds,
       coalesce(date_diff('microsecond', lag_snap_time, snap_time) = 68400000000, false) AS is_contiguous
FROM (
  SELECT security_id, snap_time, row_number() OVER ({SERIES}) AS position,
         lag(snap_time, 19) OVER ({SERIES}) AS lag_snap_time
  FROM quote_snapshots WHERE snap_time IS NOT NULL
)
"""

CROSS_SECTION_SQL = f"""
SELECT snap_time, count(*) AS n_rows, count(*) FILTER (WHERE is_contiguous) AS n_contiguous,
       avg(mid_stdev) AS mean_mid_stdev, max(mid_stdev) AS max_mid_stdev
FROM ({ROLLING_REPORT_SQL}) GROUP BY snap_time
"""

LATEST_PER_SECURITY_SQL = f"""
SELECT security_id, snap_time, bid_stdev, mid_stdev, ask_stdev FROM (
  SELECT *, row_number() OVER (PARTITION BY security_id ORDER BY snap_time DESC,
         bid_stdev ASC NULLS FIRST, mid_stdev ASC NULLS FIRST, ask_stdev ASC NULLS FIRST) AS r
  FROM ({ROLLING_FULL_HISTORY_SQL}) WHERE is_contiguous AND security_id IS NOT NULL
) WHERE r = 1
"""

SNAPSHOTS_RANGE_SQL = """
SELECT snap_time, security_id, bid, mid, ask FROM quote_snapshots
WHERE snap_time BETWEEN TIMESTAMP '2021-10-25 00:00:00' AND TIMESTAMP '2021-11-02 23:00:00'
"""

DAILY_ROLLING_SQL = f"""
SELECT CAST(snap_time AS DATE) AS snap_date, * FROM ({ROLLING_FULL_HISTORY_SQL})
"""
