"""Approximate jobs against exact answers within their stated bounds."""

import math

from compare import duck
from tickframe.jobs import feeds, fx


def quantile_ok(values, v, q):
    """``v`` is one of the values and its rank range (repeats of ``v``
    occupy several ranks) meets the allowed band around ``q * n``."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + 0.01 * n + 1 and at_or_below >= q * n - 0.01 * n


def test_approx_distinct_securities(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = dict(duck(path).execute("SELECT ccy_pair, count(DISTINCT security_id) FROM fx_prices GROUP BY 1").fetchall())
    for r in feeds.approx_distinct_securities_per_pair(spark, path).collect():
        e = exact[r.ccy_pair]
        assert abs(r.approx_securities - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_price_quantiles(spark, data_root):
    path = f"{data_root}/odd"
    rows = duck(path).execute(
        'SELECT ccy_pair, CAST("timestamp" AS DATE), list(price) FROM fx_prices '
        'WHERE ccy_pair IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL GROUP BY ALL'
    ).fetchall()
    exact = {(p, d): v for p, d, v in rows}
    out = feeds.approx_price_quantiles_per_pair_day(spark, path).collect()
    assert len(out) == len(exact)
    for r in out:
        values = exact[(r.ccy_pair, r.price_date)]
        assert r.n_prices == len(values)
        assert quantile_ok(values, r.p50_price, 0.5) and quantile_ok(values, r.p99_price, 0.99)


def test_approx_spot_age_quantiles(spark, data_root):
    from tickframe.jobs.fx_sql import SPOT_ASOF_MATCH_SQL

    path = f"{data_root}/sf0.01"
    rows = duck(path).execute(
        f"SELECT ccy_pair, list(date_diff('microsecond', spot_timestamp, \"timestamp\") / 1e6) FROM ({SPOT_ASOF_MATCH_SQL}) "
        "WHERE ccy_pair IS NOT NULL AND spot_timestamp IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    out = fx.approx_spot_age_quantiles(spark, path).collect()
    assert {r.ccy_pair for r in out} == set(exact)
    for r in out:
        ages = exact[r.ccy_pair]
        assert r.n_matched == len(ages)
        for v, q in ((r.p50_age_seconds, 0.5), (r.p90_age_seconds, 0.9), (r.p99_age_seconds, 0.99)):
            assert quantile_ok(ages, v, q)


def test_approx_top_securities(spark, data_root):
    path = f"{data_root}/odd"
    counts = dict(duck(path).execute("SELECT security_id, count(*) FROM fx_prices WHERE security_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    out = feeds.approx_top_securities(spark, path).collect()
    assert len(out) <= 20
    got = {r.security_id: r.approx_rows for r in out}
    for s, n in got.items():
        assert abs(n - counts[s]) <= 0.001 * total and counts[s] >= c20 - 0.002 * total
    for s, n in counts.items():
        if n > c20 + 0.002 * total:
            assert s in got


def test_stratified_sample_covers_every_pair(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duck(path)
    per_pair = dict(con.execute("SELECT coalesce(ccy_pair, '<null>'), count(*) FROM fx_prices GROUP BY 1").fetchall())
    sample = feeds.price_sample_per_pair(spark, path).collect()
    got = {}
    for r in sample:
        got[r.ccy_pair or "<null>"] = got.get(r.ccy_pair or "<null>", 0) + 1
    assert set(got) == set(per_pair)
    total = sum(per_pair.values())
    assert 0.005 * total <= len(sample) <= 0.02 * total + len(per_pair)
    # Every sampled row is a real row of the table.
    keys = set(con.execute("SELECT security_id, price, received_at FROM fx_prices").fetchall())
    assert all((r.security_id, r.price, r.received_at) in keys or r.price is None or math.isnan(r.price) for r in sample)


def test_bad_ticks_flag_sign_flips_zeros_and_decimals(spark):
    import datetime as dt

    # Made-up prices: one security around 100 with three planted bad ticks.
    t0 = dt.datetime(2021, 11, 1)
    rows = [(t0 + dt.timedelta(minutes=i), "SEC", 100.0 + (i % 7) * 0.3, "EURUSD", t0) for i in range(200)]
    rows += [(t0, "SEC", -100.4, "EURUSD", t0), (t0, "SEC", 0.0, "EURUSD", t0), (t0, "SEC", 100400.0, "EURUSD", t0)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, security_id string, price double, ccy_pair string, received_at timestamp_ntz")
    from tickframe.plans.prices import bad_ticks

    flagged = {(r.price, r.reason) for r in bad_ticks(df).collect()}
    assert flagged == {(-100.4, "sign flip"), (0.0, "zero price"), (100400.0, "misplaced decimal")}


def test_bad_ticks_follow_a_level_shift(spark):
    import datetime as dt

    from tickframe.plans.prices import bad_ticks

    # Made-up prices: a security trading near 100 on one day and near 130 on
    # the next (a real move, not bad ticks), with one decimal slip on day two.
    t0 = dt.datetime(2021, 11, 1)
    rows = [(t0 + dt.timedelta(minutes=i), "SEC", 100.0 + (i % 5) * 0.2, "EURUSD", t0) for i in range(100)]
    rows += [(t0 + dt.timedelta(days=1, minutes=i), "SEC", 130.0 + (i % 5) * 0.2, "EURUSD", t0) for i in range(100)]
    rows += [(t0 + dt.timedelta(days=1), "SEC", 1.304, "EURUSD", t0)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, security_id string, price double, ccy_pair string, received_at timestamp_ntz")
    flagged = {(r.price, r.reason) for r in bad_ticks(df).collect()}
    assert flagged == {(1.304, "misplaced decimal")}


def test_zero_prices_are_flagged_without_a_level_or_a_time(spark):
    from fixtures import ts
    from tickframe.plans.prices import bad_ticks

    t = ts("2021-11-01 10:00:00")
    rows = [("EURUSD", t, "zeros", 0.0), ("EURUSD", None, "zeros", 0.0), ("EURUSD", None, "mixed", 0.0), ("EURUSD", t, "mixed", 5.0)]
    found = bad_ticks(spark.createDataFrame(rows, "ccy_pair string, timestamp timestamp_ntz, security_id string, price double")).collect()
    assert sorted((r.security_id, r.reason) for r in found) == [("mixed", "zero price"), ("zeros", "zero price"), ("zeros", "zero price")]


def test_sample_weights_add_up_for_a_tiny_pair(spark):
    from tickframe.plans.prices import stratified_sample

    rows = spark.range(3).selectExpr("'EURUSD' AS ccy_pair", "id AS price")
    total = sum(r.sample_weight for r in stratified_sample(rows).collect())
    assert 2.5 < total < 9
