"""Run one job from the command line.

    python -m sway JOB INPUT_FOLDER [OUTPUT_FOLDER]
    spark-submit --py-files sway.zip sway/cli.py JOB INPUT_FOLDER [OUTPUT_FOLDER]

``INPUT_FOLDER`` holds the exports as ``<table>.parquet``.  The job writes its
stage tables to ``OUTPUT_FOLDER`` (by default a new folder below
``spark.checkpoint.dir``) and its result to ``<OUTPUT_FOLDER>/result``.
``python -m sway --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from sway.plans import (
    feature_jobs,
    influence_jobs,
    model_jobs,
    neighbour_jobs,
    review_jobs,
    study,
)

MODULES = (review_jobs, influence_jobs, neighbour_jobs, feature_jobs, model_jobs)


def jobs() -> dict:
    """Every public job function ``(spark, folder, out_dir=None) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and getattr(fn, "__module__", "") == module.__name__
                    and code.co_varnames[:3] == ("spark", "base_dir", "out_dir")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2):
                found[name] = fn
    found["influence_study"] = study.influence_study
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sway", description="Run one reviewer-influence job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input", nargs="?", help="folder with <table>.parquet exports")
    parser.add_argument("output", nargs="?", help="folder for the job's tables (must not exist)")
    parser.add_argument("--list", action="store_true", help="print the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            first = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:42s} {first}")
        return 0
    if args.job not in registry or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    spark = SparkSession.builder.appName(f"sway-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.input, args.output)
    if args.output:
        result.write.parquet(os.path.join(args.output, "result"))
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
