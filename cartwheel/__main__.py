"""Run one job by name: ``python -m cartwheel JOB FOLDER [--rows N] [--output PATH]``.

The job's result is printed (``--rows`` rows, 20 by default).  Jobs that
write take ``--output``; without it they write below ``spark.checkpoint.dir``.
``python -m cartwheel --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from cartwheel.plans import analysis_jobs, cleaning_jobs, enrichment_jobs, profiling_jobs, records_jobs
from cartwheel.streaming import order_streams, record_streams

MODULES = [profiling_jobs, cleaning_jobs, enrichment_jobs, analysis_jobs, records_jobs, order_streams, record_streams]


def jobs() -> dict:
    """Every public function of the job modules whose parameters start with ``(spark, folder)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cartwheel-{args.job}").getOrCreate()
    fn = available[args.job]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartwheel").setLevel(logging.INFO)  # the reports of the jobs
    kwargs = {"output": args.output} if args.output and "output" in inspect.signature(fn).parameters else {}
    fn(spark, args.folder, **kwargs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
