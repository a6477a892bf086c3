"""Price conversion: the original five scenarios and the edge cases of the
decision table, asserting every output column."""

import datetime as dt

import pytest

from fixtures import prices, rules, spots, ts
from tickframe.functions.pricing import NO_FACTOR, NO_SPOT
from tickframe.plans.fx import adjust_prices, adjust_prices_per_row, spots_as_received


def run(spark, p, s, r, **kw):
    out = adjust_prices(prices(spark, p), spots(spark, s), rules(spark, r), **kw)
    return sorted(
        (tuple(row) for row in out.collect()),
        key=lambda x: (x[0] or "", x[1] or dt.datetime.min, x[2] if x[2] is not None else -1e300, x[3] if x[3] is not None else -1e300),
    )


APPLIED = (True, False, "")
PASSED = (False, False, "")


@pytest.mark.parametrize(
    "pair,when,price,spot_rows,rule,expected",
    [
        # standard conversion: 156 / 1000 + 0.002, rounded
        ("USDVND", "2021-12-10 07:38:07", 156.0, [("2021-12-10 07:00:00", 0.002)], (True, 1000.0), (0.16, *APPLIED)),
        # no conversion: passed through unrounded
        ("EURUSD", "2021-12-10 10:00:00", 200.0, [("2021-12-10 09:30:00", 1.1)], (False, 99.0), (200.0, *PASSED)),
        # spot 90 minutes old: no spot
        ("GBPUSD", "2021-12-11 12:00:00", 99.0, [("2021-12-11 10:30:00", 1.25)], (True, 100.0), (None, False, True, NO_SPOT)),
        # spot 59:59 old still counts
        ("JPYUSD", "2021-12-10 12:00:00", 500.0, [("2021-12-10 11:00:01", 0.0088)], (True, 100.0), (5.01, *APPLIED)),
        # two spots: the later one wins
        (
            "USDVND",
            "2021-12-10 15:30:00",
            100.0,
            [("2021-12-10 15:00:00", 23150.0), ("2021-12-10 15:15:00", 23151.0)],
            (True, 1.0),
            (23251.0, *APPLIED),
        ),
    ],
)
def test_original_scenarios(spark, pair, when, price, spot_rows, rule, expected):
    out = run(spark, [(ts(when), "SEC1", price, pair)], [(ts(t), pair, r) for t, r in spot_rows], [(pair, *rule)])
    assert out == [(pair, ts(when), price, *expected)]


NOON = "2021-12-10 12:00:00"


def edge(spark, spot_rows=(("2021-12-10 11:30:00", 1.0),), price_rows=None, rule_rows=(("AAABBB", True, 10.0),)):
    price_rows = price_rows if price_rows is not None else [(ts(NOON), "S", 100.0, "AAABBB")]
    return run(spark, price_rows, [(ts(t) if t else None, "AAABBB", r) for t, r in spot_rows], list(rule_rows))


def test_spot_at_same_instant_matches(spark):
    assert edge(spark, [(NOON, 1.0)])[0][3:] == (11.0, *APPLIED)


def test_spot_exactly_one_hour_old_does_not_match(spark):
    assert edge(spark, [("2021-12-10 11:00:00", 1.0)])[0][3:] == (None, False, True, NO_SPOT)


def test_spot_one_microsecond_inside_matches(spark):
    assert edge(spark, [("2021-12-10 11:00:00.000001", 1.0)])[0][3:] == (11.0, *APPLIED)


def test_spot_after_the_price_does_not_match(spark):
    assert edge(spark, [("2021-12-10 12:00:01", 1.0)])[0][3:] == (None, False, True, NO_SPOT)


def test_prices_sharing_an_instant_collapse_to_the_lowest(spark):
    rows = [(ts(NOON), "S1", 100.0, "AAABBB"), (ts(NOON), "S2", 200.0, "AAABBB"), (ts(NOON), "S3", None, "AAABBB")]
    assert edge(spark, price_rows=rows) == [("AAABBB", ts(NOON), 100.0, 11.0, *APPLIED)]


def test_spots_sharing_an_instant_give_the_highest_rate(spark):
    out = edge(spark, [("2021-12-10 11:30:00", 1.0), ("2021-12-10 11:30:00", 2.0), ("2021-12-10 11:30:00", None)])
    assert out[0][3:] == (12.0, *APPLIED)


def test_latest_spot_with_null_rate_wins_without_fallback(spark):
    out = edge(spark, [("2021-12-10 11:30:00", 1.0), ("2021-12-10 11:45:00", None)])
    assert out[0][3:] == (None, False, True, NO_SPOT)


def test_unknown_pair_passes_through_unrounded(spark):
    out = edge(spark, price_rows=[(ts(NOON), "S", 1.23456, "AAABBB")], rule_rows=[("CCCDDD", True, 10.0)])
    assert out[0][3:] == (1.23456, *PASSED)


def test_null_flag_passes_through(spark):
    assert edge(spark, rule_rows=[("AAABBB", None, 10.0)])[0][3:] == (100.0, *PASSED)


def test_missing_factor_without_spot_reports_the_factor(spark):
    assert edge(spark, [], rule_rows=[("AAABBB", True, None)])[0][3:] == (None, False, True, NO_FACTOR)


def test_null_price_with_factor_and_spot_is_applied(spark):
    out = edge(spark, price_rows=[(ts(NOON), "S", None, "AAABBB")])
    assert out[0][3:] == (None, *APPLIED)


def test_zero_factor_is_applied_with_null_value(spark):
    assert edge(spark, rule_rows=[("AAABBB", True, 0.0)])[0][3:] == (None, *APPLIED)


def test_repeated_rules_multiply_rows(spark):
    out = edge(spark, rule_rows=[("AAABBB", True, 10.0), ("AAABBB", True, 100.0)])
    assert sorted(r[3] for r in out) == [2.0, 11.0]


def test_null_price_time_finds_no_spot(spark):
    out = edge(spark, price_rows=[(None, "S", 100.0, "AAABBB")])
    assert out == [("AAABBB", None, 100.0, None, False, True, NO_SPOT)]


def test_null_pair_everywhere_passes_through(spark):
    out = run(spark, [(ts(NOON), "S", 100.0, None)], [(ts("2021-12-10 11:30:00"), None, 1.0)], [(None, True, 10.0)])
    assert out == [(None, ts(NOON), 100.0, 100.0, *PASSED)]


def test_rounding_follows_binary_doubles(spark):
    out = edge(spark, [("2021-12-10 11:30:00", 0.0)], price_rows=[(ts(NOON), "S", 1.005, "AAABBB")], rule_rows=[("AAABBB", True, 1.0)])
    assert out[0][3] == 1.0


def test_spot_from_the_previous_bucket_and_day(spark):
    rows = [(ts("2021-12-11 00:10:00"), "S", 100.0, "AAABBB")]
    out = run(spark, rows, [(ts("2021-12-10 23:20:00"), "AAABBB", 1.0)], [("AAABBB", True, 10.0)], bucket=dt.timedelta(minutes=7))
    assert out[0][3:] == (11.0, *APPLIED)


def test_per_row_keeps_every_price_and_security(spark):
    p = prices(spark, [(ts(NOON), "S1", 100.0, "AAABBB"), (ts(NOON), "S1", 100.0, "AAABBB"), (ts(NOON), "S2", 200.0, "AAABBB")])
    s = spots(spark, [(ts("2021-12-10 11:30:00"), "AAABBB", 1.0)])
    r = rules(spark, [("AAABBB", True, 10.0)])
    out = sorted(tuple(x) for x in adjust_prices_per_row(p, s, r).collect())
    assert out == [
        ("AAABBB", ts(NOON), "S1", 100.0, 11.0, *APPLIED),
        ("AAABBB", ts(NOON), "S1", 100.0, 11.0, *APPLIED),
        ("AAABBB", ts(NOON), "S2", 200.0, 21.0, *APPLIED),
    ]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    # 2021-11-07 is a daylight-saving change in New York.
    p = [(ts("2021-11-07 01:30:00"), "S", 100.0, "AAABBB")]
    s = [(ts("2021-11-07 00:40:00"), "AAABBB", 1.0)]
    r = [("AAABBB", True, 10.0)]
    before = run(spark, p, s, r)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = run(spark, p, s, r)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [("AAABBB", ts("2021-11-07 01:30:00"), 100.0, 11.0, *APPLIED)]


def test_many_late_spots_of_one_hour_are_seen_only_after_their_arrival(spark):
    t = ts("2021-11-05 10:00:00")
    minute = dt.timedelta(minutes=1)
    # The spot of minute i arrives at a scattered minute of the next hour.
    arrived = {i: t + ((i * 37) % 61 + 60) * minute for i in range(60)}
    spot_rows = spark.createDataFrame(
        [(t + i * minute, "EURUSD", float(i), a) for i, a in arrived.items()],
        "timestamp timestamp_ntz, ccy_pair string, spot_mid_rate double, received_at timestamp_ntz",
    )
    price_rows = spark.createDataFrame(
        [(t + 59 * minute, "EURUSD", t + k * minute) for k in range(55, 125)], "timestamp timestamp_ntz, ccy_pair string, received_at timestamp_ntz"
    )
    got = {r.received_at: r.seen_spot_mid_rate for r in spots_as_received(price_rows, spot_rows).collect()}
    for k in range(55, 125):
        now = t + k * minute
        assert got[now] == max((float(i) for i, a in arrived.items() if a <= now), default=None)
