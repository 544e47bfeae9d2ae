"""Run one job from the command line and print its result.

    python -m tidewater plans.readings.avg_temperature_by_device /data/telemetry --rows 20

The job is named by its dotted path under ``tidewater``; it receives the
active (or a new) Spark session and the folder holding the tables.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession


def resolve(path: str):
    """The job function at ``tidewater.<path>``."""
    module, _, name = path.rpartition(".")
    if not module:
        raise ValueError(f"expected <module>.<job>, got {path!r}")
    return getattr(importlib.import_module(f"tidewater.{module}"), name)


def run(path: str, data_dir: str, spark: SparkSession | None = None) -> DataFrame:
    """The result of the job at ``path`` over the tables in ``data_dir``."""
    spark = spark or SparkSession.builder.appName(f"tidewater {path}").getOrCreate()
    return resolve(path)(spark, data_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of the job, e.g. plans.topic.rejection_counts_by_reason")
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    run(args.job, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
