"""Operators against brute-force versions on random inputs (made up for the
tests), including odd rows: NULL keys and times, repeats and ties, and time
buckets much smaller than the windows so work crosses bucket borders."""

import datetime as dt
import random
import statistics

import pytest

from tickframe.operators.asof import asof_join
from tickframe.operators.series import carry_last, gated_rolling

T0 = dt.datetime(2021, 11, 1)
HOUR = dt.timedelta(hours=1)


def random_frames(seed, n_left=300, n_right=200):
    rnd = random.Random(seed)
    keys = ["A", "B", "C", None]

    def t():
        return None if rnd.random() < 0.03 else T0 + dt.timedelta(minutes=rnd.randrange(0, 600))

    left = [(rnd.choice(keys), t(), float(i)) for i in range(n_left)]
    left += left[:10]
    right = [(rnd.choice(keys), t(), rnd.choice([None, 1.0, 2.0, 3.0])) for _ in range(n_right)]
    right += right[:10]
    return left, right


def brute_asof(left, right, tol):
    out = []
    for k, t, v in left:
        cands = [(s, r) for kk, s, r in right if k is not None and t is not None and kk == k and s is not None and t - tol < s <= t]
        if not cands:
            out.append((k, t, v, None, None))
            continue
        best = max(s for s, _ in cands)
        rates = [r for s, r in cands if s == best and r is not None]
        out.append((k, t, v, best, max(rates) if rates else None))
    return out


def key(r):
    return tuple((x is None, x if x is not None else 0) if not isinstance(x, dt.datetime) else (False, x.timestamp()) for x in r)


@pytest.mark.parametrize("seed,tol,bucket", [(1, HOUR, HOUR), (2, HOUR, dt.timedelta(minutes=7)), (3, dt.timedelta(minutes=90), dt.timedelta(minutes=20)), (4, dt.timedelta(minutes=5), dt.timedelta(days=1))])
def test_asof_join_matches_brute_force(spark, seed, tol, bucket):
    left, right = random_frames(seed)
    L = spark.createDataFrame(left, "k string, t timestamp_ntz, v double")
    R = spark.createDataFrame(right, "k string, t timestamp_ntz, r double")
    got = asof_join(L, R, "k", "t", ["r"], tolerance=tol, bucket=bucket, match_time="mt").collect()
    assert sorted((tuple(x) for x in got), key=key) == sorted(brute_asof(left, right, tol), key=key)


def series_rows(seed, n=400):
    rnd = random.Random(seed)
    rows, t = [], T0
    for _ in range(n):
        t += rnd.choice([HOUR, HOUR, HOUR, HOUR, 2 * HOUR, dt.timedelta(0), dt.timedelta(minutes=30)])
        sec = rnd.choice(["X", "Y", None])
        rows.append((t, sec, rnd.choice([None, 1.0, 2.0, 5.0]), float(rnd.randrange(100)), 1.0))
    return rows


def brute_series(rows, n):
    """Brute-force whole-series version: order by time, then bid, mid, ask NULLs first."""
    out = []
    for sec in {r[1] for r in rows}:
        s = sorted((r for r in rows if r[1] == sec and r[0] is not None), key=lambda r: (r[0], r[2] is not None, r[2] or 0, r[3]))
        for i, r in enumerate(s):
            ok = i >= n - 1 and r[0] - s[i - n + 1][0] == HOUR * (n - 1)
            vals = [x[3] for x in s[max(0, i - n + 1) : i + 1]]
            sd = statistics.stdev(vals) if ok and len(vals) >= 2 else None
            out.append((sec, r[0], i + 1, ok, sd, s[i - n + 1][0] if i >= n - 1 else None))
    return out


@pytest.mark.parametrize("window,split", [(3, dt.timedelta(hours=5)), (20, dt.timedelta(hours=7)), (5, dt.timedelta(days=30))])
def test_gated_rolling_split_equals_one_window(spark, window, split):
    rows = series_rows(window)
    df = spark.createDataFrame(rows, "t timestamp_ntz, k string, bid double, mid double, ask double")
    got = gated_rolling(df, "k", "t", ["mid"], window, HOUR, tiebreak=["bid", "mid", "ask"], split_every=split).collect()
    exp = brute_series(rows, window)
    g = sorted(((r.k, r.t, r.is_contiguous, None if r.mid_stdev is None else round(r.mid_stdev, 9)) for r in got), key=key)
    e = sorted(((s, t, ok, None if sd is None else round(sd, 9)) for s, t, _, ok, sd, _ in exp), key=key)
    assert g == e


def with_copy_groups(rows, seed):
    """Add made-up groups of exact repeats of some rows, one of them large."""
    rnd = random.Random(seed)
    out = list(rows)
    for r in rnd.sample(rows, 5):
        out += [r] * rnd.randrange(1, 6)
    out += [rows[len(rows) // 2]] * 57
    return out


def brute_positions(rows, back, window):
    """Per row (any order within ties): position, lag time, n in frame and
    the sample stdev of mid over the frame."""
    out = []
    for sec in {r[1] for r in rows}:
        s = sorted((r for r in rows if r[1] == sec and r[0] is not None), key=lambda r: (r[0], r[2] is not None, r[2] or 0, r[3]))
        for i, r in enumerate(s):
            lag = s[i - back][0] if i >= back else None
            frame = [x[3] for x in s[max(0, i - window + 1) : i + 1] if x[3] is not None]
            sd = statistics.stdev(frame) if len(frame) >= 2 else None
            out.append((sec, r[0], i + 1, lag, min(i + 1, window), sd))
    return out


def test_carry_last_crosses_buckets(spark):
    rows = [("A", T0 + dt.timedelta(hours=h), (float(h) if h in (0, 5, 30) else None)) for h in range(48)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = {r.t: r.c for r in carry_last(df, "k", "t", "v", "c", dt.timedelta(hours=4)).collect()}
    for h in range(48):
        expect = 30.0 if h >= 30 else 5.0 if h >= 5 else 0.0
        assert got[T0 + dt.timedelta(hours=h)] == expect


def test_gated_rolling_with_a_large_group_of_copies(spark):
    from tickframe.operators import series

    # Made-up series: 40 hourly rows, then 25 exact copies of one row.
    rows = [(T0 + HOUR * h, "X", 1.0, float(h % 5), 1.0) for h in range(40)]
    rows += [(T0 + HOUR * 40, "X", 1.0, 7.0, 1.0)] * 25 + [(T0 + HOUR * 41, "X", 1.0, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, k string, bid double, mid double, ask double")
    exp = brute_series(rows, 5)
    old = series.COPY_CHUNK
    series.COPY_CHUNK = 3
    try:
        got = gated_rolling(df, "k", "t", ["mid"], 5, HOUR, tiebreak=["bid", "mid", "ask"], split_every=dt.timedelta(hours=6)).collect()
    finally:
        series.COPY_CHUNK = old
    g = sorted(((r.k, r.t, r.is_contiguous, None if r.mid_stdev is None else round(r.mid_stdev, 9)) for r in got), key=key)
    e = sorted(((s, t, ok, None if sd is None else round(sd, 9)) for s, t, _, ok, sd, _ in exp), key=key)
    assert g == e


def test_latest_per_group_keeps_the_newest_row_of_each_group(spark):
    from pyspark.sql import functions as F

    from tickframe.operators.grouping import latest_per_group

    # Made-up candidate spots of two instants, one with a NULL key.
    rows = [("A", 1, 10.0), ("A", 3, 11.0), ("A", 2, 12.0), (None, 5, 1.0), (None, 4, 2.0)]
    df = spark.createDataFrame(rows, "k string, t int, r double")
    got = sorted((tuple(r) for r in latest_per_group(df, ["k"], [F.col("t").desc()]).collect()), key=str)
    assert got == sorted([("A", 3, 11.0), (None, 5, 1.0)], key=str)
