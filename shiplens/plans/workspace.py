"""Where jobs write their tables, exports and models.

Jobs never pick a machine-local folder. The output root is, in order: the
session setting ``shiplens.output.dir``; a ``shiplens`` folder under the
cluster's checkpoint directory (``spark.checkpoint.dir``); a ``shiplens``
folder under the SQL warehouse directory, unless that is a local folder while
the session runs on a cluster. Each run writes into its own new
folder below the root, so a run never replaces another run's files.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "shiplens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return f"{ckpt.rstrip('/')}/shiplens"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    local_session = spark.sparkContext.master.split("[")[0] == "local"
    if not local_session and re.match("(file:)?/", warehouse):
        raise ValueError(f"{warehouse} is local to each machine: set spark.checkpoint.dir or {OUTPUT_DIR_SETTING} to a shared folder")
    return f"{warehouse}/shiplens"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; an unreachable store is an error, not an absence."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a pattern with ``*``; none if there is nothing."""
    wanted = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = wanted.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(wanted)
    return [str(status.getPath()) for status in found or []]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put Spark's mark of a completely written table into a folder."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def new_run_dir(spark: SparkSession, job: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(spark: SparkSession, df: DataFrame, job: str = "materialized") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table under the output root.

    The output root lies in the cluster's checkpoint folder when one is set,
    so the table survives the loss of any executor. Unlike ``checkpoint()``,
    which runs its input once to count and again to save, this computes
    ``df`` once.
    """
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
