"""Command-line entry points of the daily jobs.

    python -m clickflow.jobs load     --root LOGS --warehouse WH --quarantine Q --as-of 2024-03-12 --diff-day -4
    python -m clickflow.jobs logins   --root LOGS --day 2024-03-11 --url URL --receipts R
    python -m clickflow.jobs export   --input PATH --output OUT [--label Rec]

``load`` reloads the day directories from ``as_of + diff_day`` through the
day before ``as_of``, and with ``--on-error fail`` stops at a bad line; ``logins`` posts one day's login feed and appends the
receipts; ``export`` writes every cleaned record as labelled text.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from clickflow.plans.logins import send_login_feed
from clickflow.plans.warehouse import backfill_days
from clickflow.sinks.text_export import DEFAULT_LABEL, export_cleaned_text
from clickflow.sources.text_logs import scan_daily_logs


def _date(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="clickflow.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load")
    load.add_argument("--root", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--quarantine")
    load.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")
    load.add_argument("--as-of", type=_date, default=dt.date.today())
    load.add_argument("--diff-day", type=int, required=True)
    lg = sub.add_parser("logins")
    lg.add_argument("--root", required=True)
    lg.add_argument("--day", type=_date, required=True)
    lg.add_argument("--url", required=True)
    lg.add_argument("--receipts", required=True)
    lg.add_argument("--connections", type=int, default=None)
    ex = sub.add_parser("export")
    ex.add_argument("--input", required=True, nargs="+")
    ex.add_argument("--output", required=True)
    ex.add_argument("--label", default=DEFAULT_LABEL)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"clickflow-{args.job}").getOrCreate()
    if args.job == "load":
        days = [args.as_of + dt.timedelta(days=k) for k in range(args.diff_day, 0)]
        raw = scan_daily_logs(spark, args.root, days=days) if days else None
        if raw is not None:
            backfill_days(raw, args.as_of, args.diff_day, args.warehouse, args.quarantine, days_exist=True, on_error=args.on_error)
    elif args.job == "logins":
        raw = scan_daily_logs(spark, args.root, days=[args.day])
        send_login_feed(raw, args.url, args.receipts, partitions=args.connections)
    else:
        export_cleaned_text(scan_daily_logs(spark, "", paths=args.input), args.output, args.label)


if __name__ == "__main__":
    main()
