"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, keys: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the column ``name``.

    Rows are dealt by a hash of ``keys`` into as many parts as there are shuffle
    partitions. Each part is numbered on its own and starts where the parts
    before it end, so a group with most of the rows is numbered by many tasks.
    ``rows`` is read twice and should be a saved table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("dealt_to", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("dealt_to").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "dealt_to").agg(F.count("*").alias("size"))
    starts = sizes.select(group, "dealt_to", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("starts_at"))
    own = F.row_number().over(Window.partitionBy(group, "dealt_to").orderBy(*keys)) - 1
    return dealt.withColumn(name, own).join(starts, [group, "dealt_to"]).withColumn(name, F.col(name) + F.col("starts_at")).drop("dealt_to", "starts_at")
