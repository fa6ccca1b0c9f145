"""Command line: run the refresh or one report with spark-submit or python -m.

    python -m pricewise list
    python -m pricewise refresh SOURCE_DIR
    python -m pricewise report NAME SOURCE_DIR OUTPUT_DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, memory, ``spark.checkpoint.dir``) are taken from
spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def report_names() -> list[str]:
    from .plans import jobs

    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricewise", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports that can be run")
    refresh = sub.add_parser("refresh", help="stage the inputs, write master and every report")
    refresh.add_argument("source_dir")
    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("source_dir")
    report.add_argument("output_dir")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from pyspark.sql import SparkSession

    from .plans import jobs

    spark = SparkSession.builder.appName(f"pricewise-{args.command}").getOrCreate()
    if args.command == "refresh":
        jobs.pricing_refresh_run(spark, args.source_dir).show(truncate=False)
        return 0
    if args.name not in report_names():
        parser.error(f"unknown report {args.name!r}; see 'list'")
    getattr(jobs, args.name)(spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
