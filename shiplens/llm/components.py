"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.plans.workspace import materialize


def _ranked(column: str, step: int) -> F.Column:
    return F.struct(F.xxhash64(F.col(column), F.lit(step)).alias("rank"), F.col(column).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the least id reachable) for every id in ``links`` (a, b).

    Each step merges every node into the neighbour that ranks first in a fresh
    hash order, which shrinks the graph by a constant factor whatever its
    shape. Steps are written out, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    links = materialize(spark, links.select("a", "b").distinct(), "component_links")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(spark, both.where("a <> b").distinct(), "component_links")
    members = materialize(spark, links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id")), "component_members")
    step = 0
    while not edges.isEmpty():
        step += 1
        first = F.least(F.min(_ranked("b", step)), _ranked("a", step))
        nearest = edges.groupBy("a").agg(first.alias("first"))
        merged = materialize(spark, nearest.select(F.col("a").alias("old"), F.col("first.id").alias("new")), "component_steps")
        edges = edges.join(merged.select(F.col("old").alias("a"), F.col("new").alias("na")), "a").join(merged.select(F.col("old").alias("b"), F.col("new").alias("nb")), "b")
        edges = materialize(spark, edges.where("na <> nb").select(F.col("na").alias("a"), F.col("nb").alias("b")).distinct(), "component_links")
        members = members.join(merged.withColumnRenamed("old", "root"), "root", "left").select("id", F.coalesce("new", "root").alias("root"))
        members = materialize(spark, members, "component_members")
    least = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(least, "root").select("id", "component")
