"""Run one job from the command line.

    python -m geoaudience visit_rollup /data/tables --out /data/reports/visits
    spark-submit --py-files geoaudience.zip geoaudience/__main__.py visit_rollup /data/tables --out ...
    python -m geoaudience --list

The job reads its input tables as ``<tables>/<name>.parquet`` and writes its
result as Parquet to ``--out`` (replacing it), or prints the first rows.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geoaudience.plans import (
    audiences,
    campaigns,
    daily,
    delivery,
    graphs,
    households,
    intake,
    lists,
    models,
    parcels,
    places,
    privacy,
    signals,
    sketches,
    transfers,
    visits,
)
from geoaudience.session import OUTPUT_ROOT_SETTING
from geoaudience.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name.removeprefix("run_"): fn
    for module in (audiences, campaigns, daily, delivery, graphs, households, intake, lists, models, parcels, places,
                   privacy, signals, sketches, transfers, visits, streaming)
    for name, fn in vars(module).items()
    if name.startswith("run_") and callable(fn)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geoaudience", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (replaced)")
    parser.add_argument("--output-root", help="folder in which jobs keep their published tables from run to run")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = (
        SparkSession.builder.appName(f"geoaudience-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.output_root:
        spark.conf.set(OUTPUT_ROOT_SETTING, args.output_root)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
