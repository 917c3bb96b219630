"""Repair of order lines whose destination, product or ship mode matches no network key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.sources.tables import Network

KEYS = {"state_province": "destinations", "product_name": "products", "ship_mode": "ship_modes"}


def _plain(value: str | Column) -> Column:
    """The value without outer white space, in lower case."""
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))


def _agreed(rows: DataFrame, by: str, key: str, network: Network) -> DataFrame:
    """The value of ``key`` per ``by``, where all rows have the same.

    The network keys are compared by their numbers: Spark groups numbers without
    sorting the rows, and they take less room in the shuffle than names.
    """
    names = getattr(network, KEYS[key]).select(key).where(F.col(key).isNotNull())
    numbered = names.withColumn("number", F.row_number().over(Window.orderBy(key)))
    numbered = F.broadcast(numbered) if network.small else numbered
    ends = rows.join(numbered, key).groupBy(by).agg(F.min("number").alias("number"), F.max("number").alias("greatest"))
    return ends.where("number = greatest").join(numbered, "number").select(by, F.col(key).alias(f"related_{key}"))


def repair_keys(quarantined: DataFrame, processed: DataFrame, network: Network) -> DataFrame:
    """Quarantined lines with a repaired value for each key, and whether all three were found.

    A network key stays as it is. Any other value becomes the only key that
    equals it but for case and outer white space. A missing one (null, blank or
    "unknown") is taken from what is related: the destination from the
    customer's other orders, the ship mode from the order's other lines, where
    these agree, and the product from the catalogue number.
    """
    rows = quarantined
    for key, table in KEYS.items():
        names = network.dim(table).select(F.col(key).alias("name"))
        exact = names.select(F.col("name").alias(key), F.col("name").alias(f"exact_{key}"))
        alike = names.groupBy(_plain("name").alias(f"plain_{key}")).agg(F.min("name").alias(f"alike_{key}"), F.count("*").alias("n")).where("n = 1").drop("n")
        rows = rows.join(exact, key, "left").withColumn(f"plain_{key}", _plain(key)).join(alike, f"plain_{key}", "left")
    catalogue = network.dim("products").select("product_id", F.col("product_name").alias("related_product_name"))
    rows = rows.join(_agreed(processed, "customer_id", "state_province", network), "customer_id", "left").join(_agreed(processed, "order_id", "ship_mode", network), "order_id", "left").join(catalogue, "product_id", "left")
    repaired = {}
    for key in KEYS:
        plain = F.coalesce(f"plain_{key}", F.lit(""))
        related = F.when(plain.isin("", "unknown"), F.col(f"related_{key}"))
        repaired[f"repaired_{key}"] = F.coalesce(f"exact_{key}", f"alike_{key}", related)
    whole = F.lit(True)
    for value in repaired.values():
        whole = whole & value.isNotNull()
    return rows.select(*quarantined.columns, *[value.alias(name) for name, value in repaired.items()], whole.alias("repaired"))


def repaired_lines(repairs: DataFrame) -> DataFrame:
    """The fully repaired order lines, with the repaired keys in place of the loaded ones."""
    lines = repairs.where("repaired").withColumns({key: F.col(f"repaired_{key}") for key in KEYS})
    return lines.drop("repaired", "unmatched_keys", *[f"repaired_{key}" for key in KEYS])
