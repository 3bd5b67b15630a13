"""Command line: run a report into files, or the scheduled refresh of a warehouse.

    python -m coldchain report monthly_kpis --folder /data/telemetry --out /data/out/kpis
    python -m coldchain report period_report --folder /data/telemetry --out /data/out/p --format csv
    python -m coldchain refresh --database telemetry --location s3://bucket/telemetry --as-of 2025-02-24

The same module runs under ``spark-submit``; the session then comes from the cluster's
configuration, and only the settings the library needs (UTC time zone) are applied.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from coldchain.plans import maintenance, reports
from coldchain.session import build_session
from coldchain.sources.warehouse import Warehouse


def report_names() -> list[str]:
    """Report jobs of :mod:`coldchain.plans.reports` that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if fn.__module__ != reports.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and name != "export_report_csv":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coldchain", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run a report job and write its rows")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--folder", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--out", required=True, help="output folder (must not exist)")
    rep.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    ref = sub.add_parser("refresh", help="promote the landed batch and refresh KPIs and views")
    ref.add_argument("--database", required=True)
    ref.add_argument("--location", default=None)
    ref.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    spark = build_session("coldchain-cli")
    if args.command == "report":
        df = getattr(reports, args.name)(spark, args.folder)
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
        print(f"{args.name}: wrote {spark.read.format(args.format).option('header', True).load(args.out).count()} "
              f"rows to {args.out}")
    else:
        wh = Warehouse(spark, args.database, args.location)
        now = dt.datetime.now(dt.timezone.utc)
        for row in maintenance.end_to_end_refresh(wh, args.as_of, now).collect():
            print(f"{row.table_name}: {row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
