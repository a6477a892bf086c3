"""DuckDB SQL stating what the price-conversion jobs return.

The SQL enumerates every candidate spot of a price and ranks them, a
different method from the Spark plans, so the two check each other. Views
are named after the tables.
"""

from __future__ import annotations


def _spot_match_ctes(tolerance_minutes: int = 60, as_received: bool = False) -> str:
    """CTEs ``p`` (price rows with ``rid``) and ``m`` (per ``rid``: the
    matched ``st`` and ``rate``)."""
    arrival = "AND s.received_at <= p.received_at" if as_received else ""
    return f"""
p AS (SELECT row_number() OVER () AS rid, * FROM fx_prices),
c AS (
  SELECT p.rid, s."timestamp" AS st, s.spot_mid_rate AS rate
  FROM p JOIN fx_spots s
    ON p.ccy_pair = s.ccy_pair
   AND s."timestamp" <= p."timestamp"
   AND s."timestamp" > p."timestamp" - INTERVAL {tolerance_minutes} MINUTE {arrival}
),
b AS (SELECT rid, max(st) AS st FROM c GROUP BY rid),
m AS (
  SELECT b.rid, b.st, max(c.rate) AS rate
  FROM b JOIN c ON c.rid = b.rid AND c.st = b.st
  GROUP BY b.rid, b.st
)"""


DECISION = """
  CASE WHEN r.convert_price IS NOT TRUE THEN x.price
       WHEN r.conversion_factor IS NOT NULL AND x.rate IS NOT NULL
       THEN round(x.price / nullif(CAST(r.conversion_factor AS DOUBLE), 0) + x.rate, 2) END AS new_price,
  (r.convert_price IS TRUE AND r.conversion_factor IS NOT NULL AND x.rate IS NOT NULL) AS conversion_applied,
  (r.convert_price IS TRUE AND (r.conversion_factor IS NULL OR x.rate IS NULL)) AS insufficient_data,
  CASE WHEN r.convert_price IS TRUE AND r.conversion_factor IS NULL THEN 'No conversion factor'
       WHEN r.convert_price IS TRUE AND x.rate IS NULL THEN 'No spot rate in window'
       ELSE '' END AS error_message"""


def adjusted_prices_sql(tolerance_minutes: int = 60) -> str:
    """Prices collapsed per pair and instant, then converted."""
    return f"""
WITH p AS (SELECT ccy_pair, "timestamp", min(price) AS price FROM fx_prices GROUP BY ALL),
c AS (
  SELECT p.ccy_pair, p."timestamp", s."timestamp" AS st, s.spot_mid_rate AS rate
  FROM p JOIN fx_spots s
    ON p.ccy_pair = s.ccy_pair AND s."timestamp" <= p."timestamp"
   AND s."timestamp" > p."timestamp" - INTERVAL {tolerance_minutes} MINUTE
),
b AS (SELECT ccy_pair, "timestamp", max(st) AS st FROM c GROUP BY ALL),
m AS (
  SELECT b.ccy_pair, b."timestamp", max(c.rate) AS rate
  FROM b JOIN c ON c.ccy_pair = b.ccy_pair AND c."timestamp" = b."timestamp" AND c.st = b.st
  GROUP BY ALL
),
x AS (
  SELECT p.ccy_pair, p."timestamp", p.price, m.rate
  FROM p LEFT JOIN m ON p.ccy_pair = m.ccy_pair AND p."timestamp" = m."timestamp"
)
SELECT x.ccy_pair, x."timestamp", x.price, {DECISION}
FROM x LEFT JOIN ccy_rules r ON x.ccy_pair = r.ccy_pair
"""


ADJUSTED_PRICES_SQL = adjusted_prices_sql()

ADJUSTED_PRICES_PER_ROW_SQL = f"""
WITH {_spot_match_ctes()},
x AS (SELECT p.*, m.rate FROM p LEFT JOIN m ON p.rid = m.rid)
SELECT x.ccy_pair, x."timestamp", x.security_id, x.price, {DECISION}
FROM x LEFT JOIN ccy_rules r ON x.ccy_pair = r.ccy_pair
"""

SPOT_ASOF_MATCH_SQL = f"""
WITH {_spot_match_ctes()}
SELECT p.ccy_pair, p."timestamp", p.security_id, p.price, m.st AS spot_timestamp, m.rate AS spot_mid_rate
FROM p LEFT JOIN m ON p.rid = m.rid
"""

SPOT_INTERVAL_CANDIDATES_SQL = """
SELECT p.ccy_pair, p."timestamp", p.security_id, p.price, s."timestamp" AS spot_timestamp, s.spot_mid_rate
FROM fx_prices p LEFT JOIN fx_spots s
  ON p.ccy_pair = s.ccy_pair AND s."timestamp" <= p."timestamp"
 AND s."timestamp" > p."timestamp" - INTERVAL 1 HOUR
"""

RULE_LOOKUP_SQL = """
SELECT p.ccy_pair, p."timestamp", p.security_id, p.price, r.convert_price, r.conversion_factor
FROM fx_prices p LEFT JOIN ccy_rules r ON p.ccy_pair = r.ccy_pair
"""

PRICES_PER_INSTANT_SQL = """
SELECT ccy_pair, "timestamp", min(price) AS price, count(*) AS n_rows FROM fx_prices GROUP BY ALL
"""

ADJUSTED_AS_RECEIVED_SQL = f"""
WITH {_spot_match_ctes(as_received=True)},
x AS (SELECT p.*, m.rate FROM p LEFT JOIN m ON p.rid = m.rid)
SELECT x.ccy_pair, x."timestamp", x.security_id, x.price, x.received_at, {DECISION}
FROM x LEFT JOIN ccy_rules r ON x.ccy_pair = r.ccy_pair
"""

LATE_SPOT_RESTATEMENT_SQL = f"""
WITH {_spot_match_ctes()},
seen_c AS (
  SELECT p.rid, s."timestamp" AS st, s.spot_mid_rate AS rate
  FROM p JOIN fx_spots s
    ON p.ccy_pair = s.ccy_pair AND s."timestamp" <= p."timestamp"
   AND s."timestamp" > p."timestamp" - INTERVAL 60 MINUTE AND s.received_at <= p.received_at
),
seen_b AS (SELECT rid, max(st) AS st FROM seen_c GROUP BY rid),
seen AS (
  SELECT seen_b.rid, max(seen_c.rate) AS rate
  FROM seen_b JOIN seen_c ON seen_c.rid = seen_b.rid AND seen_c.st = seen_b.st GROUP BY seen_b.rid
),
pub AS (
  SELECT x.rid, x.ccy_pair, x."timestamp", x.security_id, x.price, x.received_at, r.convert_price, r.conversion_factor,
         row_number() OVER (PARTITION BY x.rid ORDER BY r.convert_price, r.conversion_factor) AS k, {DECISION}
  FROM (SELECT p.*, seen.rate FROM p LEFT JOIN seen ON p.rid = seen.rid) x
  LEFT JOIN ccy_rules r ON x.ccy_pair = r.ccy_pair
),
res AS (
  SELECT x.rid, row_number() OVER (PARTITION BY x.rid ORDER BY r.convert_price, r.conversion_factor) AS k, {DECISION}
  FROM (SELECT p.*, m.rate FROM p LEFT JOIN m ON p.rid = m.rid) x
  LEFT JOIN ccy_rules r ON x.ccy_pair = r.ccy_pair
)
SELECT pub.ccy_pair, pub."timestamp", pub.security_id, pub.price, pub.received_at,
       pub.new_price AS published_price, pub.error_message AS published_message,
       res.new_price AS restated_price, res.error_message AS restated_message
FROM pub JOIN res ON pub.rid = res.rid AND pub.k = res.k
WHERE pub.new_price IS DISTINCT FROM res.new_price
   OR pub.conversion_applied IS DISTINCT FROM res.conversion_applied
   OR pub.error_message IS DISTINCT FROM res.error_message
"""

TOLERANCE_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT ccy_pair, CAST({t} AS INTEGER) AS tolerance_minutes, count(*) AS n_rows,
       count(*) FILTER (WHERE conversion_applied) AS n_applied,
       count(*) FILTER (WHERE error_message = 'No spot rate in window') AS n_no_spot,
       count(*) FILTER (WHERE error_message = 'No conversion factor') AS n_no_factor
FROM ({adjusted_prices_sql(t)}) GROUP BY ccy_pair"""
    for t in (5, 15, 60, 240)
)

CONVERSION_DAILY_SUMMARY_SQL = f"""
SELECT ccy_pair, CAST("timestamp" AS DATE) AS price_date, count(*) AS n_rows,
       count(*) FILTER (WHERE conversion_applied) AS n_applied,
       count(*) FILTER (WHERE NOT conversion_applied AND NOT insufficient_data) AS n_passed,
       count(*) FILTER (WHERE error_message = 'No conversion factor') AS n_no_factor,
       count(*) FILTER (WHERE error_message = 'No spot rate in window') AS n_no_spot
FROM ({ADJUSTED_PRICES_SQL}) GROUP BY ALL
"""

PAIRS_MOST_MISSING_SPOTS_SQL = f"""
WITH n AS (
  SELECT ccy_pair, count(*) AS n_no_spot FROM ({ADJUSTED_PRICES_SQL})
  WHERE ccy_pair IS NOT NULL AND error_message = 'No spot rate in window' GROUP BY ccy_pair
)
SELECT CAST(row_number() OVER (ORDER BY n_no_spot DESC, ccy_pair) AS INTEGER) AS top_rank, ccy_pair, n_no_spot
FROM n ORDER BY n_no_spot DESC, ccy_pair LIMIT 10
"""

SPOT_AGE_HISTOGRAM_SQL = f"""
SELECT ccy_pair,
       CAST(floor(date_diff('microsecond', spot_timestamp, "timestamp") / 60000000.0) AS INTEGER) AS age_minute,
       count(*) AS n_prices
FROM ({SPOT_ASOF_MATCH_SQL}) GROUP BY ALL
"""

SPOT_WINDOW_SUMMARY_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, * FROM fx_prices)
SELECT any_value(p.ccy_pair) AS ccy_pair, any_value(p."timestamp") AS "timestamp",
       any_value(p.security_id) AS security_id, any_value(p.price) AS price,
       count(s."timestamp") AS n_spots, min(s.spot_mid_rate) AS min_rate,
       max(s.spot_mid_rate) AS max_rate, avg(s.spot_mid_rate) AS mean_rate
FROM p LEFT JOIN fx_spots s
  ON p.ccy_pair = s.ccy_pair AND s."timestamp" <= p."timestamp"
 AND s."timestamp" > p."timestamp" - INTERVAL 1 HOUR
GROUP BY p.rid
"""

UNMATCHED_PAIRS_SQL = """
WITH pp AS (SELECT ccy_pair, count(*) AS n FROM fx_prices WHERE ccy_pair IS NOT NULL GROUP BY 1),
rp AS (SELECT DISTINCT ccy_pair FROM ccy_rules WHERE ccy_pair IS NOT NULL),
sp AS (SELECT DISTINCT ccy_pair FROM fx_spots WHERE ccy_pair IS NOT NULL),
u AS (
  SELECT coalesce(pp.ccy_pair, rp.ccy_pair) AS ccy_pair, pp.ccy_pair IS NOT NULL AS in_prices,
         rp.ccy_pair IS NOT NULL AS in_rules, coalesce(pp.n, 0) AS n_prices
  FROM pp FULL JOIN rp ON pp.ccy_pair = rp.ccy_pair
  WHERE pp.ccy_pair IS NULL OR rp.ccy_pair IS NULL
)
SELECT u.ccy_pair, u.in_prices, u.in_rules, sp.ccy_pair IS NOT NULL AS in_spots, u.n_prices
FROM u LEFT JOIN sp ON u.ccy_pair = sp.ccy_pair
"""

_CONVERTED = f"""
x AS (
  SELECT *, CAST("timestamp" AS DATE) AS d FROM ({ADJUSTED_PRICES_PER_ROW_SQL})
  WHERE conversion_applied AND new_price IS NOT NULL AND security_id IS NOT NULL AND "timestamp" IS NOT NULL
)"""

END_OF_DAY_MARKS_SQL = f"""
WITH {_CONVERTED},
a AS (SELECT security_id, d, max("timestamp") AS lt, count(*) AS n FROM x GROUP BY ALL),
lp AS (
  SELECT x.security_id, x.d, min(x.new_price) AS np FROM x JOIN a
    ON x.security_id = a.security_id AND x.d = a.d AND x."timestamp" = a.lt GROUP BY ALL
),
lk AS (
  SELECT x.security_id, x.d, min(x.ccy_pair) AS k FROM x
  JOIN a ON x.security_id = a.security_id AND x.d = a.d AND x."timestamp" = a.lt
  JOIN lp ON x.security_id = lp.security_id AND x.d = lp.d AND x.new_price = lp.np GROUP BY ALL
)
SELECT a.security_id, a.d AS price_date, a.lt AS last_timestamp, lk.k AS ccy_pair, lp.np AS new_price, a.n AS n_converted
FROM a JOIN lp ON a.security_id = lp.security_id AND a.d = lp.d
JOIN lk ON a.security_id = lk.security_id AND a.d = lk.d
"""

CONVERTED_HOURLY_VOLATILITY_SQL = f"""
WITH {_CONVERTED},
h AS (SELECT *, date_trunc('hour', "timestamp") AS hs FROM x),
l AS (SELECT security_id, hs, max("timestamp") AS lt FROM h GROUP BY ALL),
cl AS (
  SELECT h.security_id, h.hs, min(h.new_price) AS close FROM h
  JOIN l ON h.security_id = l.security_id AND h.hs = l.hs AND h."timestamp" = l.lt GROUP BY ALL
),
w AS (
  SELECT security_id, hs, close,
         row_number() OVER (PARTITION BY security_id ORDER BY hs) AS rn,
         lag(hs, 19) OVER (PARTITION BY security_id ORDER BY hs) AS lag_hs,
         stddev_samp(close) OVER (PARTITION BY security_id ORDER BY hs ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM cl
)
SELECT security_id, hs AS hour_start, close,
       coalesce(rn >= 20 AND date_diff('microsecond', lag_hs, hs) = 68400000000, false) AS is_contiguous,
       CASE WHEN rn >= 20 AND date_diff('microsecond', lag_hs, hs) = 68400000000 THEN sd END AS close_stdev
FROM w
"""

PRICE_FEED_SQL = 'SELECT ccy_pair, "timestamp", price FROM fx_prices'
SPOT_FEED_SQL = 'SELECT ccy_pair, "timestamp", spot_mid_rate FROM fx_spots'

DAILY_ADJUSTED_PRICES_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS price_date, * FROM ({ADJUSTED_PRICES_SQL})
"""

CONVERTED_DAILY_VOLATILITY_SQL = f"""
WITH {_CONVERTED},
l AS (SELECT security_id, d, max("timestamp") AS lt FROM x GROUP BY ALL),
cl AS (
  SELECT x.security_id, x.d, min(x.new_price) AS close FROM x
  JOIN l ON x.security_id = l.security_id AND x.d = l.d AND x."timestamp" = l.lt GROUP BY ALL
),
w AS (
  SELECT security_id, d, close,
         row_number() OVER (PARTITION BY security_id ORDER BY d) AS rn,
         lag(d, 19) OVER (PARTITION BY security_id ORDER BY d) AS lag_d,
         stddev_samp(close) OVER (PARTITION BY security_id ORDER BY d ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM cl
)
SELECT security_id, d AS price_date, close,
       coalesce(rn >= 20 AND d - lag_d = 19, false) AS is_contiguous,
       CASE WHEN rn >= 20 AND d - lag_d = 19 THEN sd END AS close_stdev
FROM w
"""
