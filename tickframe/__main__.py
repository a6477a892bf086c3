"""Command line: ``python -m tickframe fx ...`` and ``python -m tickframe rolling ...``.

Both run on the session Spark gives them (``spark-submit`` settings, or
local mode when started plainly) and exit with status 1 on failure.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import time

from tickframe.session import build_session


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tickframe", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    fx = sub.add_parser("fx", help="convert prices with spot rates and conversion rules")
    fx.add_argument("--price-file", required=True, help="Parquet prices")
    fx.add_argument("--spot-file", required=True, help="Parquet spot rates")
    fx.add_argument("--ccy-file", required=True, help="conversion rules (CSV with a header, or Parquet)")
    fx.add_argument("--output-file", required=True, help="output folder of ';'-delimited CSV")
    fx.add_argument("--tolerance-minutes", type=int, default=60)
    fx.add_argument("--per-row", action="store_true", help="one line for each price row, not for each pair and instant")
    rolling = sub.add_parser("rolling", help="gated rolling standard deviations of quote snapshots")
    rolling.add_argument("--input-file", required=True, help="Parquet snapshots")
    rolling.add_argument("--output-file", required=True, help="output folder of ';'-delimited CSV")
    rolling.add_argument("--start-date", default="2021-11-20 00:00:00")
    rolling.add_argument("--end-date", default="2021-11-23 09:00:00")
    rolling.add_argument("--lookback-days", type=int, default=7)
    rolling.add_argument("--rolling-window", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master)
    started = time.perf_counter()
    try:
        if args.job == "fx":
            from tickframe.jobs.fx import run_fx_adjustment

            out = run_fx_adjustment(
                spark, args.price_file, args.spot_file, args.ccy_file, args.output_file, dt.timedelta(minutes=args.tolerance_minutes), per_row=args.per_row
            )
        else:
            from tickframe.jobs.rolling import run_rolling_report

            out = run_rolling_report(
                spark, args.input_file, args.output_file, args.start_date, args.end_date, args.lookback_days, args.rolling_window
            )
        rows = out.count()
    except Exception as error:
        print(f"failed after {time.perf_counter() - started:.3f} s: {error}", file=sys.stderr)
        return 1
    print(f"wrote {rows} rows to {args.output_file} in {time.perf_counter() - started:.3f} s")
    return 0


if __name__ == "__main__":
    sys.exit(main())
