"""Operators over the network tables: checks, map points, distances, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.config import DEFAULT, Settings
from shiplens.functions.geo import haversine_miles, haversine_sql
from shiplens.operators.frames import union_all
from shiplens.sources.tables import NETWORK_KEYS, Network


def _fail_unless(known, message_prefix: str, value):
    """Filter predicate that is true for known rows and raises for unknown ones."""
    text = F.concat(F.lit(message_prefix), F.coalesce(value.cast("string"), F.lit("<null>")))
    return F.when(known.isNull(), F.raise_error(text)).otherwise(F.lit(True))


def network_points(network: Network) -> DataFrame:
    """Factories and destinations as one set of map points, nulls kept."""
    factories = network.factories.select(
        F.lit("factory").alias("kind"), F.col("factory").alias("name"), "lat", "lon"
    )
    destinations = network.destinations.select(
        F.lit("destination").alias("kind"), F.col("state_province").alias("name"), "lat", "lon"
    )
    return factories.unionByName(destinations)


def distance_matrix(network: Network, settings: Settings = DEFAULT) -> DataFrame:
    """Haversine miles from every factory to every destination.

    The product of two network tables whose sizes were checked when the
    network was loaded (a handful of factories by tens of destinations), so
    the factory side is broadcast and nothing is shuffled.
    """
    factories = network.dim("factories").select(
        "factory", F.col("lat").alias("_f_lat"), F.col("lon").alias("_f_lon")
    )
    destinations = network.destinations.select(
        "state_province", F.col("lat").alias("_d_lat"), F.col("lon").alias("_d_lon")
    )
    return destinations.crossJoin(factories).select(
        "factory",
        "state_province",
        haversine_miles(F.col("_f_lat"), F.col("_f_lon"), F.col("_d_lat"), F.col("_d_lon"), settings.earth_radius_miles).alias(
            "distance_miles"
        ),
    )


def locate_factories(network: Network) -> DataFrame:
    """Each product's current factory with its coordinates; fails on an unknown factory."""
    factories = network.dim("factories").select(
        F.col("factory").alias("current_factory"), "lat", "lon", F.lit(True).alias("_known")
    )
    return (
        network.products.select("product_name", "current_factory")
        .join(factories, "current_factory", "left")
        .where(_fail_unless(F.col("_known"), "unknown factory: ", F.col("current_factory")))
        .select("product_name", "current_factory", "lat", "lon")
    )


def geocode_destinations(current: DataFrame, network: Network) -> DataFrame:
    """Destination coordinates for every order line; fails on an unknown destination."""
    dest = network.dim("destinations").select("state_province", "lat", "lon", F.lit(True).alias("_known"))
    return (
        current.select("row_id", "state_province")
        .join(dest, "state_province", "left")
        .where(_fail_unless(F.col("_known"), "unknown destination: ", F.col("state_province")))
        .select("row_id", "state_province", "lat", "lon")
    )


def assign_factories(current: DataFrame, network: Network) -> DataFrame:
    """Each order line's current factory by exact product name; null when unknown."""
    products = network.dim("products").select("product_name", "current_factory")
    return current.select("row_id", "product_name").join(products, "product_name", "left").select(
        "row_id", "product_name", "current_factory"
    )


def network_validation(network: Network) -> DataFrame:
    """Duplicate or null keys, missing coordinates and products naming unknown factories.

    One row per (table_name, key_value, problem) with the number of rows that
    carry the problem. Works on tables of any size: every check is an
    aggregate or an anti join.
    """
    parts = []
    for table, key in NETWORK_KEYS.items():
        df = getattr(network, table)
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", F.lit("duplicate key").alias("problem"), "rows")
        )
        parts.append(
            df.where(F.col(key).isNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "key_value", F.lit("null key").alias("problem"), "rows")
        )
        if table in ("destinations", "factories"):
            parts.append(
                df.where(F.col("lat").isNull() | F.col("lon").isNull())
                .groupBy(F.col(key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(
                    F.lit(table).alias("table_name"), "key_value", F.lit("missing coordinate").alias("problem"), "rows"
                )
            )
    known = network.dim("factories").select(F.col("factory").alias("current_factory")).distinct()
    parts.append(
        network.products.join(known, "current_factory", "left_anti")
        .groupBy(F.col("product_name").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("products").alias("table_name"), "key_value", F.lit("unknown factory").alias("problem"), "rows")
    )
    return union_all(parts)


# Reference SQL (DuckDB) for the network queries.

NETWORK_POINTS_SQL = """SELECT 'factory' AS kind, factory AS name, lat, lon FROM factories
UNION ALL SELECT 'destination', state_province, lat, lon FROM destinations"""


def _distance_matrix_sql() -> str:
    return (
        "SELECT f.factory, d.state_province, "
        + haversine_sql("f.lat", "f.lon", "d.lat", "d.lon")
        + " AS distance_miles FROM factories f, destinations d"
    )


DISTANCE_MATRIX_SQL = _distance_matrix_sql()

LOCATE_FACTORIES_SQL = """SELECT p.product_name, p.current_factory, f.lat, f.lon
FROM products p JOIN factories f ON p.current_factory = f.factory"""

NETWORK_VALIDATION_SQL = """
SELECT 'destinations' AS table_name, state_province AS key_value, 'duplicate key' AS problem, count(*) AS rows
FROM destinations WHERE state_province IS NOT NULL GROUP BY state_province HAVING count(*) > 1
UNION ALL SELECT 'factories', factory, 'duplicate key', count(*) FROM factories
  WHERE factory IS NOT NULL GROUP BY factory HAVING count(*) > 1
UNION ALL SELECT 'products', product_name, 'duplicate key', count(*) FROM products
  WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) > 1
UNION ALL SELECT 'ship_modes', ship_mode, 'duplicate key', count(*) FROM ship_modes
  WHERE ship_mode IS NOT NULL GROUP BY ship_mode HAVING count(*) > 1
UNION ALL SELECT 'destinations', NULL, 'null key', count(*) FROM destinations WHERE state_province IS NULL HAVING count(*) > 0
UNION ALL SELECT 'factories', NULL, 'null key', count(*) FROM factories WHERE factory IS NULL HAVING count(*) > 0
UNION ALL SELECT 'products', NULL, 'null key', count(*) FROM products WHERE product_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'ship_modes', NULL, 'null key', count(*) FROM ship_modes WHERE ship_mode IS NULL HAVING count(*) > 0
UNION ALL SELECT 'destinations', state_province, 'missing coordinate', count(*) FROM destinations
  WHERE lat IS NULL OR lon IS NULL GROUP BY state_province
UNION ALL SELECT 'factories', factory, 'missing coordinate', count(*) FROM factories
  WHERE lat IS NULL OR lon IS NULL GROUP BY factory
UNION ALL SELECT 'products', product_name, 'unknown factory', count(*) FROM products p
  WHERE NOT EXISTS (SELECT 1 FROM factories f WHERE f.factory = p.current_factory) GROUP BY product_name
"""
