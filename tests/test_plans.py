"""Physical plans: work stays in the JVM, windows are shared, filters reach
the scan."""

import datetime as dt

import pytest

from tickframe.jobs import fx


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversion_reads_only_the_columns_it_uses(spark, data_root):
    plan = plan_of(fx.fx_adjust_prices(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,price:double,ccy_pair:string>" in plan
    assert "security_id" not in plan and "received_at" not in plan


def test_window_summary_uses_only_running_frames(spark, data_root):
    plan = plan_of(fx.spot_window_summary(spark, f"{data_root}/sf0.001"))
    frames = plan.split("specifiedwindowframe(RangeFrame, ")[1:]
    assert frames and all(f.startswith("unboundedpreceding$()") for f in frames)


def test_conversion_scans_spots_once(spark, data_root):
    plan = plan_of(fx.fx_adjust_prices(spark, f"{data_root}/sf0.001"))
    assert plan.count("spot_mid_rate:double>") == 1


def test_long_windows_copy_a_row_at_most_once(spark):
    from tickframe.operators.series import WEEK, with_time_context

    rows = spark.sql("SELECT timestamp_ntz'2021-11-01' + make_dt_interval(0, id) AS t FROM range(0, 5000, 7)")
    copies = with_time_context(rows, "t", dt.timedelta(hours=2000), WEEK).groupBy("t").count()
    assert copies.agg({"count": "max"}).first()[0] == 2
