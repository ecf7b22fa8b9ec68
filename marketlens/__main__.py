"""Command-line entry point for the batch jobs.

Run with ``python -m marketlens <command> ...`` or through ``spark-submit``; the
session picks up the cluster's configuration and only fills in the library's
defaults. Examples::

    python -m marketlens load --source /raw --format csv --target /tables
    python -m marketlens analyses --data /tables --target /out/analyses
    python -m marketlens report --data /tables --target /out/report [--compact]
    python -m marketlens profile --data /tables --target /out/profile
    python -m marketlens dashboards --data /tables --target /out/dashboards
    python -m marketlens snapshot --data /tables --target /out/marts
    python -m marketlens query monthly_gmv --data /tables [--target /out/monthly_gmv]
    python -m marketlens sql "SELECT * FROM v_geo_orders" --data /tables [--target /out/result]
"""

from __future__ import annotations

import argparse
import sys

from . import queries
from .plans import jobs
from .session import build_session
from .sources.tables import read_marketplace

QUERY_NAMES = sorted(n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
                     and getattr(getattr(queries, n), "__module__", "") == queries.__name__)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketlens", description="Marketplace analytics on Spark")
    p.add_argument("--master", default=None, help="Spark master when not run through spark-submit")
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the nine sources into Parquet tables")
    load.add_argument("--source", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--format", default="csv", choices=["csv", "parquet"])
    for name in ("analyses", "report", "profile", "dashboards", "snapshot"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--data", required=True, help="folder with <table>.parquet")
        cmd.add_argument("--target", required=True)
        if name == "report":
            cmd.add_argument("--compact", action="store_true")
            cmd.add_argument("--author", default=None)
    q = sub.add_parser("query", help="run one analysis and show or write it")
    q.add_argument("name", choices=QUERY_NAMES)
    q.add_argument("--data", required=True)
    q.add_argument("--target", default=None)
    text = sub.add_parser("sql", help="run SQL text over the tables and marts and show or write the result")
    text.add_argument("text")
    text.add_argument("--data", required=True)
    text.add_argument("--target", default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    if args.command == "load":
        status = jobs.load_dataset(spark, args.source, args.target, fmt=args.format)
    elif args.command in ("query", "sql"):
        df = (queries.run_sql(spark, args.data, args.text) if args.command == "sql"
              else getattr(queries, args.name)(spark, args.data))
        if args.target:
            df.write.mode("overwrite").parquet(args.target)
            return 0
        df.show(50, truncate=False)
        return 0
    else:
        m = read_marketplace(spark, args.data)
        if args.command == "analyses":
            status = jobs.run_analyses(m, args.target)
        elif args.command == "report":
            status = jobs.export_report(m, args.target, compact=args.compact, author=args.author)
        elif args.command == "profile":
            status = jobs.profile_dataset(m, args.target)
        elif args.command == "dashboards":
            status = jobs.dashboard_extract(m, args.target)
        else:
            status = jobs.snapshot_marts(m, args.target)
    status.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
