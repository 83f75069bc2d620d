"""Run one job from the command line.

    python -m tessella plans.archive_jobs.image_tile_summary_job /data/tiles-db --show 20
    python -m tessella plans.store_jobs.answer_get_requests_job hdfs://nn/tiles-db \\
        --out hdfs://nn/reports/answers

Cluster options (master, ``--jars`` for the codec jar, memory) go in
``PYSPARK_SUBMIT_ARGS`` or ``spark-defaults.conf`` as for any PySpark program.

The job is named by its module path under ``tessella`` and its function, which
must take ``(spark, tables_dir)``. The result is shown, written as Parquet, or
both.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessella", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under tessella, e.g. plans.archive_jobs.count_tiles_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessella.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"tessella {func_name}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
