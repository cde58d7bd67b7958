"""Run a report from the command line.

    python -m orderlens list
    python -m orderlens run channel_summary --root /lake/extracts --out /lake/reports/channel_summary
    python -m orderlens run bounce_report_daily --root ... --out ... --csv

``run`` computes the report with the parameters of its scheduled run and
overwrites ``--out`` in full (Parquet, or one CSV file with ``--csv``).
Settings are sized from the input with ``orderlens.session``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens.plans import alerts, blocks, customers, full_report, funnels, ingest, inventory, ledgers, orders, performance, promotions, retention, sales
from orderlens.session import apply_conf, input_size, recommended_conf
from orderlens.sources.files import publish_snapshot, write_csv

_MODULES = (orders, full_report, sales, customers, retention, funnels, promotions, ledgers, inventory, performance, alerts, ingest, blocks)


def reports() -> dict:
    """Every ``*_job(spark, root)`` of the report modules, by report name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("report")
    run.add_argument("--root", required=True, help="folder of <table>.parquet extracts")
    run.add_argument("--out", required=True, help="target path, overwritten in full")
    run.add_argument("--csv", action="store_true", help="write one CSV file instead of Parquet")
    run.add_argument("--cores", type=int, default=None, help="total cores of the cluster, for sizing")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see `python -m orderlens list`")
    spark = SparkSession.builder.appName(f"orderlens-{args.report}").getOrCreate()
    cores = args.cores or spark.sparkContext.defaultParallelism
    apply_conf(spark, recommended_conf(input_size(spark, args.root), cores))
    result = available[args.report](spark, args.root)
    if args.csv:
        write_csv(result, args.out, single_file=True)
    else:
        publish_snapshot(result, [args.out])


if __name__ == "__main__":
    main()
