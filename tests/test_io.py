"""Readers and writers: nanosecond Parquet, rules CSV by header, the ';'
sink round trip, missing inputs, and range pushdown."""

import datetime as dt
import glob
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fixtures import rules, ts
from tickframe.jobs.fx import fx_adjust_prices_per_row, run_fx_adjustment
from tickframe.sources.parquet import read_prices, read_snapshots_range, read_spots


def write_nanos(path, table):
    pq.write_table(table, path)
    assert pq.ParquetFile(path).schema_arrow.field(0).type == pa.timestamp("ns")


def test_nanosecond_prices_load_to_microseconds(spark, scratch):
    path = os.path.join(scratch, "prices.parquet")
    t = pd.Series([pd.Timestamp("2021-12-10 07:38:07.123456789"), pd.NaT], dtype="datetime64[ns]")
    write_nanos(
        path,
        pa.table({"timestamp": pa.array(t, type=pa.timestamp("ns")), "security_id": ["A", "B"], "price": [156.0, None], "ccy_pair": ["USDVND", None]}),
    )
    rows = read_prices(spark, path).collect()
    assert [tuple(r) for r in rows] == [("USDVND", ts("2021-12-10 07:38:07.123456"), 156.0), (None, None, None)]
    assert read_prices(spark, path).schema["timestamp"].dataType.typeName() == "timestamp_ntz"


def test_nanosecond_spots_and_range_scan(spark, scratch):
    path = os.path.join(scratch, "spots.parquet")
    t = pd.Series([pd.Timestamp("2021-12-10 07:00:00.000000999")], dtype="datetime64[ns]")
    write_nanos(path, pa.table({"timestamp": pa.array(t, type=pa.timestamp("ns")), "ccy_pair": ["USDVND"], "spot_mid_rate": [0.002]}))
    assert [tuple(r) for r in read_spots(spark, path).collect()] == [("USDVND", ts("2021-12-10 07:00:00"), 0.002)]

    snap = os.path.join(scratch, "snaps.parquet")
    times = pd.Series(pd.date_range("2021-10-24 23:00", periods=6, freq="D"), dtype="datetime64[ns]")
    write_nanos(
        snap,
        pa.table({"snap_time": pa.array(times, type=pa.timestamp("ns")), "security_id": ["S"] * 6, "bid": [1.0] * 6, "mid": [1.0] * 6, "ask": [1.0] * 6}),
    )
    got = read_snapshots_range(spark, snap, "2021-11-1 00:00:00", "2021-11-2 23:00:00", dt.timedelta(days=7)).collect()
    assert [r.snap_time for r in got] == [ts("2021-10-25 23:00:00") + dt.timedelta(days=i) for i in range(5)]


def test_missing_inputs_raise(spark, scratch):
    with pytest.raises(Exception):
        read_prices(spark, os.path.join(scratch, "nope.parquet")).collect()
    with pytest.raises(Exception):
        run_fx_adjustment(spark, os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet"), os.path.join(scratch, "c.csv"), os.path.join(scratch, "out"))


def test_conversion_from_files_to_files(spark, scratch):
    p = os.path.join(scratch, "p.parquet")
    s = os.path.join(scratch, "s.parquet")
    r = os.path.join(scratch, "r.csv")
    t = pd.Series([pd.Timestamp("2021-12-10 07:38:07")], dtype="datetime64[ns]")
    pq.write_table(pa.table({"timestamp": pa.array(t, type=pa.timestamp("ns")), "security_id": ["X"], "price": [156.0], "ccy_pair": ["USDVND"]}), p)
    st = pd.Series([pd.Timestamp("2021-12-10 07:00:00")], dtype="datetime64[ns]")
    pq.write_table(pa.table({"timestamp": pa.array(st, type=pa.timestamp("ns")), "ccy_pair": ["USDVND"], "spot_mid_rate": [0.002]}), s)
    with open(r, "w") as f:
        f.write("ccy_pair,conversion_factor,convert_price\nUSDVND,1000,True\n")
    out = run_fx_adjustment(spark, p, s, r, os.path.join(scratch, "out")).collect()
    assert [tuple(x) for x in out] == [("USDVND", ts("2021-12-10 07:38:07"), 156.0, 0.16, True, False, "")]


def test_range_filter_reaches_the_scan(spark, data_root):
    df = read_snapshots_range(spark, f"{data_root}/sf0.001/quote_snapshots.parquet", "2021-11-1 00:00:00", "2021-11-2 23:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(snap_time" in plan and "LessThanOrEqual(snap_time" in plan


def test_command_line_runs_both_jobs_and_reports_failure(spark, data_root, scratch, capsys):
    from tickframe.__main__ import main

    sf = f"{data_root}/sf0.001"
    out = os.path.join(scratch, "fx")
    assert main(["fx", "--price-file", f"{sf}/fx_prices.parquet", "--spot-file", f"{sf}/fx_spots.parquet",
                 "--ccy-file", f"{sf}/ccy_rules.parquet", "--output-file", out]) == 0
    assert glob.glob(os.path.join(out, "part-*"))
    report = os.path.join(scratch, "rolling")
    assert main(["rolling", "--input-file", f"{sf}/quote_snapshots.parquet", "--output-file", report,
                 "--start-date", "2021-11-1 00:00:00", "--end-date", "2021-11-2 23:00:00", "--rolling-window", "3"]) == 0
    assert main(["rolling", "--input-file", os.path.join(scratch, "missing.parquet"), "--output-file", report]) == 1
    assert "failed" in capsys.readouterr().err


def test_per_row_conversion_to_csv(spark, scratch, data_root):
    source = f"{data_root}/sf0.001"
    files = [f"{source}/{t}.parquet" for t in ("fx_prices", "fx_spots", "ccy_rules")]
    out = run_fx_adjustment(spark, *files, f"{scratch}/rows", per_row=True)
    assert out.count() == fx_adjust_prices_per_row(spark, source).count()
