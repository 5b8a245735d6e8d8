"""Run one job over a folder of tables and write its result as Parquet.

    python -m patronage list
    python -m patronage run customer_spend /data/shop /data/out/customer_spend
    python -m patronage run current_plan_upsert /data/shop /data/out/plans --state /data/state/plans

The job name is the name of a ``run_<name>`` function in the plan and
streaming modules.  The result replaces any earlier output at the target.
Streams and upserts go on where they stopped if they get the same ``--state``
folder again.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import audits, cleaning, delivery, forecasts, loyalty, models, offers, orders, reports, retention, sharing, subscriptions
from patronage.settings import apply_unset, cluster_settings, input_size
from patronage.streaming import jobs as streams

MODULES = (loyalty, offers, cleaning, delivery, orders, subscriptions, retention, reports, audits, sharing, models, forecasts, streams)


def runners() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m patronage", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet for each input table")
    run.add_argument("output", help="where to write the result as Parquet")
    run.add_argument("--state", help="folder in which a stream or upsert keeps its progress between runs")
    args = parser.parse_args(argv)

    jobs = runners()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    options = {"state": args.state} if args.state else {}
    if options and "state" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} is no stream or upsert, so it keeps no state")
    spark = SparkSession.builder.appName(f"patronage-{args.job}").getOrCreate()
    apply_unset(spark, cluster_settings(input_size(spark, args.tables), spark.sparkContext.defaultParallelism))
    jobs[args.job](spark, args.tables, **options).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
