"""Command-line entry points for scheduled runs.

    python -m fundcast funding-run --data DIR --as-of 2026-02-16 [--out DIR] [--holidays all]
    python -m fundcast sheet-sync --data DIR
    python -m fundcast backtest --data DIR

Outputs go under ``--out`` (default: the ``funding`` folder under the session's
``spark.checkpoint.dir``). The run date is always passed in, never read from the
clock.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from fundcast import config, session
from fundcast.plans import backtests, funding, sheet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundcast")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("funding-run", help="publish the funding report and route status for one run date")
    run.add_argument("--data", required=True, help="folder holding the planner's tables")
    run.add_argument("--as-of", required=True, type=dt.date.fromisoformat, help="run date (yyyy-mm-dd)")
    run.add_argument("--start", type=dt.date.fromisoformat, default=config.DEFAULT_START)
    run.add_argument("--out", default=None, help="output folder (default: under spark.checkpoint.dir)")
    run.add_argument("--holidays", choices=["last", "all"], default="last")
    sync = sub.add_parser("sheet-sync", help="load the newest funding-sheet export into the target table")
    sync.add_argument("--data", required=True)
    bt = sub.add_parser("backtest", help="pooled backtest accuracy per route")
    bt.add_argument("--data", required=True)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"fundcast-{args.command}").config("spark.ui.enabled", "false")
    spark = session.configure(builder.config("spark.ui.showConsoleProgress", "false").getOrCreate())
    if args.command == "funding-run":
        params = config.PlanParams(start=args.start, as_of=args.as_of, holiday_mode=args.holidays)
        out = args.out or session.work_path(spark, "funding")
        result = funding.run_funding_plan(spark, args.data, out, params)
        result.status.orderBy("route").show(100, truncate=False)
        print(f"report written under {out}/report/run_date={args.as_of}")
        return 0
    if args.command == "sheet-sync":
        outcome, path = sheet.run_sync(spark, args.data)
        print({"success": outcome.success, "inserted": outcome.inserted, "error": outcome.error, "target": path})
        return 0 if outcome.success else 1
    backtests.route_backtest_metrics(spark, args.data).orderBy("route").show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
