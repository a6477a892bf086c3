"""Versions of converted prices against recomputing each moment, and their laws."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickframe.jobs import fx

BASE = dt.datetime(2021, 11, 1, 12)
PRICE = "timestamp timestamp_ntz, security_id string, price double, ccy_pair string, received_at timestamp_ntz"
SPOT = "timestamp timestamp_ntz, ccy_pair string, spot_mid_rate double, received_at timestamp_ntz"


def newest(spots, pair, time, moment):
    known = [(t, r if r is not None else float("-inf")) for t, p, r, a in spots if None not in (t, p, pair, time) and p == pair and a <= moment and time - dt.timedelta(hours=1) < t <= time]
    rate = max(known)[1] if known else None
    return None if rate == float("-inf") else rate


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_and_last_versions_are_the_other_conversions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    versions = fx.fx_adjust_version_history(spark, path).cache()
    rows = lambda df, columns: Counter(tuple(map(str, r)) for r in df.select(columns).collect())
    first = fx.fx_adjust_as_received(spark, path)
    assert rows(versions.where("known_from = received_at"), first.columns) == rows(first, first.columns)
    last = fx.fx_adjust_prices_per_row(spark, path)
    assert rows(versions.where("known_to is null"), last.columns) == rows(last, last.columns)
    assert versions.where(F.col("known_to") <= F.col("known_from")).isEmpty()
    versions.unpersist()
