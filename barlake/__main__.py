"""Run one job from the command line.

    python -m barlake list
    python -m barlake market.top_performers /data/tables --show 20
    python -m barlake history.bar_gaps /data/tables --output /data/reports/bar_gaps
    python -m barlake market.market_batch_run /data/tables --master yarn --conf spark.checkpoint.dir=hdfs:///ckpt

``<plan>.<job>`` names a function of ``barlake.plans.<plan>`` taking (spark, table_folder).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLANS = ["market", "history", "intake", "sync", "runs", "backups", "streams", "custom", "operations", "warehouse"]


def _jobs():
    for plan in PLANS:
        module = importlib.import_module(f"barlake.plans.{plan}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                yield f"{plan}.{name}", fn


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m barlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<plan>.<job>, or 'list'")
    parser.add_argument("root", nargs="?", help="table folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    jobs = dict(_jobs())
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder; try 'list'")

    from pyspark.sql import SparkSession

    from barlake.session import build_session
    conf = dict(item.split("=", 1) for item in args.conf)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master, f"barlake {args.job}", conf)
    try:
        result = jobs[args.job](spark, args.root)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
            print(f"wrote {args.output}")
        else:
            result.show(args.show, truncate=False)
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
