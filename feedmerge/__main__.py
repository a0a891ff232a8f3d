"""Run one job from the command line.

    python -m feedmerge <job> <data_dir> [--out <parquet folder>] [--show N]

``<job>`` is ``<module>.<function>`` of ``feedmerge.plans`` (e.g. ``sync.fact_load``,
``reports.application_funnel``).  The Spark session comes from the environment
(``spark-submit`` or the defaults); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedmerge", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in feedmerge.plans, e.g. sync.fact_load")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result to this Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"feedmerge.plans.{module}"), name)
    spark = SparkSession.builder.getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
