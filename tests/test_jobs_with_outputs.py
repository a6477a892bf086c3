"""Jobs that write outputs: parameter-set reports, daily builds and their
single-day rebuilds, quarantines."""

import datetime as dt
import glob
import os

import pytest

from compare import diff, duck
from tickframe.jobs import feeds
from tickframe.jobs.fx_sql import DAILY_ADJUSTED_PRICES_SQL


def test_quarantines_cover_every_row(spark, data_root, scratch):
    path = f"{data_root}/odd"
    out = os.path.join(scratch, "q")
    bad = feeds.price_validation_quarantine(spark, path, out).count()
    clean = spark.read.parquet(os.path.join(out, "clean"))
    con = duck(path)
    total, distinct_good = con.execute(
        "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_prices WHERE \"timestamp\" IS NOT NULL AND "
        "regexp_full_match(ccy_pair, '[A-Z]{6}') AND price > 0)) FROM fx_prices"
    ).fetchone()
    assert clean.count() == distinct_good
    assert clean.count() + bad <= total and clean.distinct().count() == clean.count()
