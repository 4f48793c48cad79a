"""Run a lectern job from the command line.

    python -m lectern JOB --root FOLDER [--out FOLDER] [--show N]

JOB is ``<module>.<function>`` of ``lectern.plans`` (for example
``processing.process_articles`` or ``topic_reports.offset_gaps``) or of
``lectern.streaming`` (for example ``jobs.process_articles_stream``).
FOLDER holds the tables as ``<name>.parquet``. The job's result is written
to ``--out`` as Parquet, or its first rows are printed with ``--show``.
Set ``spark.checkpoint.dir`` (for example with ``spark-submit --conf``) to a
folder the cluster shares; jobs keep their sinks and checkpoints there.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("lectern.plans", "lectern.streaming")


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function):
            return getattr(module, function)
    raise SystemExit(f"no job {job!r} in {', '.join(PACKAGES)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lectern", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("--root", required=True, help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"lectern {args.job}").getOrCreate()
    result = fn(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
