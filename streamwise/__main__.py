"""Run one named job and write its result.

    python -m streamwise JOB BASE_DIR OUT_DIR [--format parquet|json|csv]

JOB is the name of a job function in ``streamwise.plans.market``,
``streamwise.plans.retail``, ``streamwise.plans.feeds`` or
``streamwise.streaming.jobs`` taking ``(spark, base_dir)``; BASE_DIR holds the
landed ``<table>.parquet`` files; the result is written to OUT_DIR.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from streamwise.plans import feeds, market, retail
from streamwise.session import apply_recommended_conf
from streamwise.streaming import jobs

MODULES = (market, retail, feeds, jobs)


def find_job(name: str):
    """The job function called ``name`` (public, taking spark and base_dir)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.isfunction(fn):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="streamwise", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = apply_recommended_conf(SparkSession.builder.appName(f"streamwise-{args.job}").getOrCreate())
    job(spark, args.base_dir).write.mode("overwrite").format(args.format).save(args.out_dir)


if __name__ == "__main__":
    main()
