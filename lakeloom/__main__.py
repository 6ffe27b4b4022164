"""Run a job from the command line.

    python -m lakeloom list
    python -m lakeloom run monthly_revenue_by_country --tables /data/platform --show 20
    python -m lakeloom run silver_sales_build --tables /data/platform --out /lake/run1 --write /lake/out

Under spark-submit, ship the package with ``--py-files`` and run this
module's file. ``--write`` stores the job's result as Parquet; otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from lakeloom.plans import checks, cube, daily, incremental, ingest, legacy, metrics, reports, sales, streams

MODULES = [sales, cube, incremental, ingest, streams, legacy, checks, metrics, reports, daily]


def jobs() -> dict:
    """Every public job: a function of (spark, base, ...) defined in a plans module."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="folder for tables the job publishes")
    run.add_argument("--write", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master for a local session")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    from lakeloom.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    fn = table[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
