"""Run one job from the command line and write its result as Parquet.

    spark-submit geoledger/cli.py merged_history /data/field /data/out/history
    spark-submit geoledger/cli.py merged_history /data/field /data/out/bh7 --tenant TN002 --point P-12 BH-7

The session comes from ``spark-submit`` (or a local default), so cluster
settings stay with the caller. Jobs that write table states also use the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that reads a data folder, by name."""
    from geoledger.operators import (
        access,
        approx,
        arrivals,
        catalog,
        cleanse,
        history,
        lookups,
        models,
        quality,
        readback,
        validate,
    )
    from geoledger.plans import history_export, preview, sync
    from geoledger.sources import bodies
    from geoledger.streaming import access_stream, sync_stream, windows

    modules = [access, approx, arrivals, catalog, cleanse, history, lookups, models, quality, readback,
               validate, history_export, preview, sync, bodies, access_stream, sync_stream, windows]
    found = {}
    for module in modules:
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a geoledger job and write its result as Parquet.")
    parser.add_argument("job", help="job name, for example merged_history")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out_dir", help="new folder for the result")
    parser.add_argument("--tenant", help="tenant whose rows the job reads")
    parser.add_argument("--project", dest="proj_id", help="read one project only")
    parser.add_argument("--point", nargs=2, metavar=("PROJECT", "POINT"), help="read one point only")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(available))}")
    job = available[args.job]
    options = {k: v for k in ("tenant", "proj_id", "point") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - signature(job).parameters.keys():
        parser.error(f"{args.job} has no option for {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"geoledger-{args.job}").getOrCreate()
    job(spark, args.data_dir, **options).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
    sys.exit(main())
