"""Current version of each order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Order lines that one task sorts at a time, on average.
LINES_PER_TASK = 250_000


def current_versions(order_lines: DataFrame) -> DataFrame:
    """Keep, per row_id, the load with the greatest ingested_at.

    Rows that share row_id and ingested_at are identical copies, so the pick
    is unique. One shuffle on row_id; a row_id has only a handful of versions,
    so no group is large. The lines are dealt to the tasks before they are
    sorted, and large inputs to as many tasks as they need, so that a task sorts
    its lines once and in memory however many there are.
    """
    tasks = -(-order_lines.count() // LINES_PER_TASK)
    many = tasks > int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = order_lines.repartition(tasks, "row_id") if many else order_lines.repartition("row_id")
    latest_first = Window.partitionBy("row_id").orderBy(F.col("ingested_at").desc())
    return (
        dealt.withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def current_versions_by_batch(order_lines: DataFrame) -> DataFrame:
    """Keep, per ``batch`` and row_id, the load with the greatest ingested_at.

    A task gets parts of few batches, so that a table with a folder for each
    batch has few files.
    """
    sizes = order_lines.groupBy("batch").count().agg(F.sum("count").alias("lines"), F.count("*").alias("batches")).first()
    tasks = max(-(-(sizes["lines"] or 0) // LINES_PER_TASK), sizes["batches"], 1)
    parts = -(-tasks // max(sizes["batches"], 1))
    latest_first = Window.partitionBy("batch", "_part", "row_id").orderBy(F.col("ingested_at").desc())
    return (
        order_lines.withColumn("_part", F.pmod(F.xxhash64("row_id"), F.lit(parts)))
        .repartition(tasks, "batch", "_part")
        .withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version", "_part")
    )
