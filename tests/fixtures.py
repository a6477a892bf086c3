"""Small inputs built in the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

PRICE_SCHEMA = "timestamp timestamp_ntz, security_id string, price double, ccy_pair string"
SPOT_SCHEMA = "timestamp timestamp_ntz, ccy_pair string, spot_mid_rate double"
RULE_SCHEMA = "ccy_pair string, convert_price boolean, conversion_factor double"
SNAP_SCHEMA = "snap_time timestamp_ntz, security_id string, bid double, mid double, ask double"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def prices(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def spots(spark, rows):
    return spark.createDataFrame(rows, SPOT_SCHEMA)


def rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAP_SCHEMA)
