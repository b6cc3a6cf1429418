"""Command line: ``spark-submit staygate/__main__.py <command> ...`` or ``python -m staygate``.

Commands:

* ``load FEED PATH --load-date D --warehouse DIR [--mode append|replace|replace_file]``: validate, quarantine
  and load one landed file (or folder) for an explicit load date.
* ``run FEED PATH --warehouse DIR``: process landed files from start to end: load them as above, dated by
  their names and replacing earlier runs, write the transformed rows, archive the raw lines, and
  print a line for each file.
* ``compact FEED --warehouse DIR``: merge the small files that loads leave behind.
* ``ingest FEED LANDING_DIR --warehouse DIR --checkpoint DIR``: load every newly landed
  ``<feed>-*.csv`` file once, then stop (run it on a schedule, or with ``--continuous``).
* ``register-dimensions ROOT --database NAME``: register the seven CSV dimension tables.
* ``report NAME TABLES_DIR OUT``: run a report over ``<name>.parquet`` tables and write it as
  Parquet to ``OUT``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from staygate.feeds import FEEDS

REPORT_MODULES = ["gate", "bookings", "payments", "reviews", "dimensions", "raw", "sketches",
                  "loads", "models"]


def _report(name: str):
    for mod in REPORT_MODULES:
        m = importlib.import_module(f"staygate.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staygate")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load")
    p.add_argument("feed", choices=sorted(FEEDS))
    p.add_argument("path")
    p.add_argument("--load-date", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--mode", choices=["append", "replace", "replace_file"], default="append")
    p = sub.add_parser("run")
    p.add_argument("feed", choices=sorted(FEEDS))
    p.add_argument("path")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("compact")
    p.add_argument("feed", choices=sorted(FEEDS))
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("feed", choices=sorted(FEEDS))
    p.add_argument("landing_dir")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--continuous", action="store_true")
    p = sub.add_parser("register-dimensions")
    p.add_argument("root")
    p.add_argument("--database", required=True)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("tables_dir")
    p.add_argument("out")
    args = parser.parse_args(argv)

    from staygate.session import build_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or build_session(app_name=f"staygate-{args.command}")
    if args.command == "load":
        from staygate.sinks.warehouse import Warehouse
        res = Warehouse(spark, args.warehouse).load_file(FEEDS[args.feed], args.path,
                                                         args.load_date, mode=args.mode)
        print(res.counts)
    elif args.command == "run":
        from staygate.sinks.warehouse import Warehouse
        from staygate.sources.raw_lines import read_raw_lines
        runs = Warehouse(spark, args.warehouse).run_files(FEEDS[args.feed], read_raw_lines(spark, args.path))
        for row in runs.toLocalIterator():
            print(row.asDict())
    elif args.command == "compact":
        from staygate.sinks.warehouse import Warehouse
        Warehouse(spark, args.warehouse).compact(FEEDS[args.feed])
    elif args.command == "ingest":
        from staygate.sinks.warehouse import Warehouse
        from staygate.streaming.landed import ingest
        q = ingest(spark, FEEDS[args.feed], args.landing_dir, Warehouse(spark, args.warehouse),
                   args.checkpoint, available_now=not args.continuous)
        q.awaitTermination()
    elif args.command == "register-dimensions":
        from staygate.sources.dimensions import register_dimensions
        for name in register_dimensions(spark, args.root, args.database):
            print(name)
    else:
        _report(args.name)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
