"""Run one job from the command line and write its rows as Parquet.

    python -m shiplens JOB DATA_DIR OUTPUT_DIR [NAME=VALUE ...]

JOB is a function of :mod:`shiplens.plans.jobs` or :mod:`shiplens.plans.pipeline`
(for example ``recommendations``, ``route_summary``, ``cluster_routes``);
DATA_DIR holds the input tables as ``<name>.parquet``; OUTPUT_DIR must not
exist yet. Further arguments set the job's parameters, with values in JSON, for
example ``priority=0.8`` or ``regions='["Plains"]'``. The Spark session comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import SparkSession

from shiplens.plans import jobs, pipeline


def find_job(name: str):
    for module in (jobs, pipeline):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str]) -> int:
    if len(argv) < 3 or not all("=" in option for option in argv[3:]):
        print(__doc__)
        return 2
    name, data_dir, output_dir, *options = argv
    parameters = {key: json.loads(value) for key, _, value in (option.partition("=") for option in options)}
    job = find_job(name)
    spark = SparkSession.builder.appName(f"shiplens-{name}").getOrCreate()
    job(spark, data_dir, **parameters).write.mode("errorifexists").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
