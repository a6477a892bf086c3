"""DuckDB SQL stating what the feed-analytics and quality jobs return."""

from __future__ import annotations

SECURITIES_PER_PAIR_SQL = """
SELECT ccy_pair, count(*) AS n_rows, count(DISTINCT security_id) AS n_securities FROM fx_prices GROUP BY ccy_pair
"""

LATE_ARRIVALS_SQL = """
SELECT ccy_pair, CAST("timestamp" AS DATE) AS price_date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', "timestamp", received_at) > 3600000000) AS n_late,
       max(date_diff('microsecond', "timestamp", received_at)) / 1000000.0 AS max_delay_seconds
FROM fx_prices WHERE ccy_pair IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""

_VALID_SPOTS = 'SELECT * FROM fx_spots WHERE ccy_pair IS NOT NULL AND "timestamp" IS NOT NULL'

LATEST_SPOT_PER_HOUR_SQL = f"""
WITH s AS (SELECT *, date_trunc('hour', "timestamp") AS hs FROM ({_VALID_SPOTS})),
l AS (SELECT ccy_pair, hs, max("timestamp") AS lt FROM s GROUP BY ALL)
SELECT l.ccy_pair, l.hs AS hour_start, l.lt AS spot_timestamp, max(s.spot_mid_rate) AS spot_mid_rate
FROM l JOIN s ON s.ccy_pair = l.ccy_pair AND s.hs = l.hs AND s."timestamp" = l.lt
GROUP BY ALL
"""

HOURLY_BARS_SQL = f"""
WITH s AS (SELECT *, date_trunc('hour', "timestamp") AS hs FROM ({_VALID_SPOTS}) WHERE spot_mid_rate IS NOT NULL),
g AS (
  SELECT ccy_pair, hs, min("timestamp") AS ft, max("timestamp") AS lt, max(spot_mid_rate) AS high,
         min(spot_mid_rate) AS low, count(*) AS n_spots
  FROM s GROUP BY ALL
)
SELECT g.ccy_pair, g.hs AS hour_start,
       (SELECT min(spot_mid_rate) FROM s WHERE s.ccy_pair = g.ccy_pair AND s."timestamp" = g.ft) AS open,
       g.high, g.low,
       (SELECT max(spot_mid_rate) FROM s WHERE s.ccy_pair = g.ccy_pair AND s."timestamp" = g.lt) AS close,
       g.n_spots
FROM g
"""

COVERAGE_PER_DAY_SQL = f"""
SELECT ccy_pair, CAST("timestamp" AS DATE) AS spot_date, count(*) AS n_spots,
       CAST(count(DISTINCT hour("timestamp")) AS INTEGER) AS n_hours
FROM ({_VALID_SPOTS}) GROUP BY ALL
"""

SPOT_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT ccy_pair, "timestamp", count(*) AS n_rows,
         count(DISTINCT spot_mid_rate) + max(CASE WHEN spot_mid_rate IS NULL THEN 1 ELSE 0 END) AS n_rates,
         min(spot_mid_rate) AS min_rate, max(spot_mid_rate) AS max_rate
  FROM ({_VALID_SPOTS}) GROUP BY ALL
) WHERE n_rates > 1
"""

HOURLY_ASOF_GRID_SQL = f"""
WITH span AS (
  SELECT ccy_pair, date_trunc('hour', min("timestamp")) AS lo, date_trunc('hour', max("timestamp")) AS hi
  FROM ({_VALID_SPOTS}) GROUP BY ccy_pair
),
g AS (SELECT ccy_pair, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span),
c AS (
  SELECT g.ccy_pair, g.h, s."timestamp" AS st, s.spot_mid_rate AS rate
  FROM g JOIN fx_spots s ON s.ccy_pair = g.ccy_pair AND s."timestamp" <= g.h AND s."timestamp" > g.h - INTERVAL 1 HOUR
),
b AS (SELECT ccy_pair, h, max(st) AS st FROM c GROUP BY ALL),
m AS (SELECT b.ccy_pair, b.h, b.st, max(c.rate) AS rate FROM b JOIN c ON c.ccy_pair = b.ccy_pair AND c.h = b.h AND c.st = b.st GROUP BY ALL)
SELECT g.ccy_pair, g.h AS hour_start, m.st AS spot_timestamp, m.rate AS spot_mid_rate
FROM g LEFT JOIN m ON g.ccy_pair = m.ccy_pair AND g.h = m.h
"""

SPOT_HOURLY_VOLATILITY_SQL = f"""
SELECT ccy_pair, hour_start,
       coalesce(rn >= 20 AND date_diff('microsecond', lag_h, hour_start) = 68400000000, false) AS is_contiguous,
       CASE WHEN rn >= 20 AND date_diff('microsecond', lag_h, hour_start) = 68400000000 THEN sd END AS close_stdev
FROM (
  SELECT ccy_pair, hour_start,
         row_number() OVER (PARTITION BY ccy_pair ORDER BY hour_start) AS rn,
         lag(hour_start, 19) OVER (PARTITION BY ccy_pair ORDER BY hour_start) AS lag_h,
         stddev_samp(close) OVER (PARTITION BY ccy_pair ORDER BY hour_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM ({HOURLY_BARS_SQL})
)
"""

SNAPSHOT_DUPLICATES_SQL = """
SELECT *, CASE WHEN n_versions = 1 THEN 'exact' ELSE 'conflicting' END AS kind FROM (
  SELECT security_id, snap_time, count(*) AS n_rows,
         count(DISTINCT concat_ws('|', coalesce(CAST(bid AS VARCHAR), 'null'), coalesce(CAST(mid AS VARCHAR), 'null'),
                                   coalesce(CAST(ask AS VARCHAR), 'null'))) AS n_versions
  FROM quote_snapshots WHERE snap_time IS NOT NULL GROUP BY ALL
) WHERE n_rows >= 2
"""

_DISTINCT_TIMES = """
SELECT security_id, snap_time, count(*) AS n FROM quote_snapshots
WHERE security_id IS NOT NULL AND snap_time IS NOT NULL GROUP BY ALL
"""

GAP_REPORT_SQL = f"""
SELECT security_id, prev AS gap_after, snap_time AS gap_before,
       date_diff('microsecond', prev, snap_time) / 1000000.0 AS gap_seconds,
       CAST(floor(date_diff('microsecond', prev, snap_time) / 3600000000) - 1 AS BIGINT) AS missing_hours
FROM (SELECT *, lag(snap_time) OVER (PARTITION BY security_id ORDER BY snap_time) AS prev FROM ({_DISTINCT_TIMES}))
WHERE date_diff('microsecond', prev, snap_time) > 3600000000
"""

CONTIGUOUS_RUNS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN date_diff('microsecond', lag(snap_time) OVER (PARTITION BY security_id ORDER BY snap_time), snap_time)
                      = 3600000000 THEN 0 ELSE 1 END AS brk
  FROM ({_DISTINCT_TIMES})
),
r AS (SELECT *, sum(brk) OVER (PARTITION BY security_id ORDER BY snap_time) AS run_id FROM t)
SELECT security_id, min(snap_time) AS run_start, max(snap_time) AS run_end, count(*) AS n_times, sum(n) AS n_rows
FROM r GROUP BY security_id, run_id
"""

HOURLY_GRID_SQL = """
WITH s AS (
  SELECT security_id, date_trunc('hour', snap_time) AS h FROM quote_snapshots
  WHERE security_id IS NOT NULL AND snap_time IS NOT NULL
),
c AS (SELECT security_id, h, count(*) AS n FROM s GROUP BY ALL),
span AS (SELECT security_id, min(h) AS lo, max(h) AS hi FROM c GROUP BY ALL),
g AS (SELECT security_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span)
SELECT g.security_id, g.h AS hour_start, coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) > 0 AS present
FROM g LEFT JOIN c ON g.security_id = c.security_id AND g.h = c.h
"""

RULES_AUDIT_SQL = """
WITH r AS (
  SELECT *,
    count(DISTINCT concat_ws('|', coalesce(CAST(convert_price AS VARCHAR), 'null'), coalesce(CAST(conversion_factor AS VARCHAR), 'null')))
      OVER (PARTITION BY ccy_pair) AS versions,
    count(*) OVER (PARTITION BY ccy_pair, convert_price, conversion_factor) AS same
  FROM ccy_rules
),
q AS (SELECT DISTINCT ccy_pair FROM fx_prices WHERE ccy_pair IS NOT NULL)
SELECT r.ccy_pair, r.convert_price, r.conversion_factor,
  CASE WHEN r.ccy_pair IS NULL THEN 'null pair'
       WHEN NOT regexp_full_match(r.ccy_pair, '[A-Z]{6}') THEN 'bad pair'
       WHEN r.convert_price IS NULL THEN 'null flag'
       WHEN r.convert_price AND r.conversion_factor IS NULL THEN 'missing factor'
       WHEN r.convert_price AND r.conversion_factor = 0 THEN 'zero factor'
       WHEN r.versions > 1 THEN 'conflicting rules'
       WHEN r.same > 1 THEN 'repeated rule'
       WHEN q.ccy_pair IS NULL THEN 'unquoted pair'
       ELSE 'ok' END AS issue
FROM r LEFT JOIN q ON r.ccy_pair = q.ccy_pair
"""

PRICE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT "timestamp", security_id, price, ccy_pair, received_at,
    CASE WHEN "timestamp" IS NULL THEN 'null time'
         WHEN ccy_pair IS NULL THEN 'null pair'
         WHEN NOT regexp_full_match(ccy_pair, '[A-Z]{6}') THEN 'bad pair'
         WHEN price IS NULL THEN 'null price'
         WHEN price <= 0 THEN 'non-positive price' END AS reason
  FROM fx_prices
) WHERE reason IS NOT NULL
"""

SNAPSHOT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT snap_time, security_id, bid, mid, ask,
    CASE WHEN snap_time IS NULL THEN 'null time'
         WHEN security_id IS NULL THEN 'null security'
         WHEN bid > ask THEN 'crossed quote'
         WHEN bid <= 0 OR mid <= 0 OR ask <= 0 THEN 'non-positive quote' END AS reason
  FROM quote_snapshots
) WHERE reason IS NOT NULL
"""

SPOT_RETURN_CORRELATION_SQL = """
WITH closes AS (
    SELECT ccy_pair, CAST(timestamp AS DATE) AS d, spot_mid_rate AS c
    FROM fx_spots WHERE ccy_pair IS NOT NULL AND timestamp IS NOT NULL AND spot_mid_rate > 0
    QUALIFY row_number() OVER (PARTITION BY ccy_pair, CAST(timestamp AS DATE) ORDER BY timestamp DESC, spot_mid_rate DESC) = 1
), returns AS (
    SELECT now.ccy_pair, now.d, ln(now.c / before.c) AS r
    FROM closes AS now JOIN closes AS before ON now.ccy_pair = before.ccy_pair AND before.d = now.d - 1
)
SELECT a.ccy_pair AS pair_a, b.ccy_pair AS pair_b, count(*) AS n_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns AS a JOIN returns AS b ON a.d = b.d AND a.ccy_pair < b.ccy_pair
GROUP BY ALL
"""
