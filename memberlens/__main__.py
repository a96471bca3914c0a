"""Run one job from the command line and write its result.

    python -m memberlens profiles.store_member_profile /data/shop/tables
    spark-submit --py-files memberlens.zip memberlens/__main__.py reports.funnel /data/shop/tables \
        --out /data/out/funnel

The job is ``<module>.<function>`` under ``memberlens.plans`` or ``memberlens.streaming``;
it receives the session and the source folder. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    for package in ("memberlens.plans", "memberlens.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), name)
        except (ImportError, AttributeError):
            continue
    raise SystemExit(f"unknown job {job!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="memberlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. reports.funnel")
    parser.add_argument("source_dir", help="folder with one <table>.parquet per source table")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"memberlens {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
