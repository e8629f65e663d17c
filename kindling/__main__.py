"""Command line: ``python -m kindling list`` or ``python -m kindling run JOB DATA_DIR [--now ISO] [--rows N]``.

Also usable as the application file of ``spark-submit``. Results are printed with ``show``; writes made by
a job (tables, views, stream state) go where the session's settings point.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from kindling.jobs import CLOCKED, JOBS, run


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kindling", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run_parser = sub.add_parser("run", help="run one job and print its result")
    run_parser.add_argument("job", choices=sorted(JOBS))
    run_parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    run_parser.add_argument("--now", help="run instant, ISO 8601 (UTC when no offset); default: now")
    run_parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name}{' (takes --now)' if name in CLOCKED else ''}")
        return 0

    now = None
    if args.now:
        now = dt.datetime.fromisoformat(args.now)
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
    spark = SparkSession.builder.appName(f"kindling {args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, now).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
