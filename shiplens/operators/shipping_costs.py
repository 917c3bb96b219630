"""Where shipping eats the margin, and how much of that a nearer factory would save."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.config import DEFAULT, Settings
from shiplens.functions.geo import haversine_sql
from shiplens.functions.numeric import ratio
from shiplens.operators.network import distance_matrix
from shiplens.operators.prepare import PROCESSED_ORDERS_CTE
from shiplens.sources.tables import Network


def avoidable_shipping_cost(processed: DataFrame, network: Network, settings: Settings = DEFAULT) -> DataFrame:
    """Shipping cost per factory and region, beside the least it could be from the nearest factory.

    Orders without a distance or units are left out. A null region is a group
    of its own. The nearest distance is one value per destination, so the
    orders are joined to a table the size of the network and aggregated once.
    """
    nearest = distance_matrix(network, settings).groupBy("state_province").agg(F.min("distance_miles").alias("nearest_miles"))
    if network.fits_broadcast("destinations"):
        nearest = F.broadcast(nearest)
    shipped = processed.where(F.col("distance_miles").isNotNull() & F.col("units").isNotNull())
    cost = F.lit(settings.cost_per_unit_mile) * F.col("units")
    per_region = (
        shipped.join(nearest, "state_province", "inner")
        .groupBy("current_factory", "region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("distance_miles").alias("avg_distance_miles"),
            F.avg("nearest_miles").alias("avg_nearest_miles"),
            F.sum("sales").alias("total_sales"),
            F.sum(cost * F.col("distance_miles")).alias("shipping_cost"),
            F.sum(cost * F.col("nearest_miles")).alias("least_cost"),
        )
    )
    return per_region.withColumn("margin_points_lost", ratio(F.lit(100.0) * F.col("shipping_cost"), F.col("total_sales")))


# Reference SQL (DuckDB).
AVOIDABLE_SHIPPING_COST_SQL = (
    PROCESSED_ORDERS_CTE
    + """, nearest AS (
  SELECT d.state_province, min("""
    + haversine_sql("f.lat", "f.lon", "d.lat", "d.lon")
    + """) AS miles
  FROM destinations d CROSS JOIN factories f GROUP BY d.state_province
)
SELECT current_factory, region, count(*) AS orders, avg(distance_miles) AS avg_distance_miles,
       avg(miles) AS avg_nearest_miles, sum(sales) AS total_sales, sum(0.05 * distance_miles * units) AS shipping_cost,
       sum(0.05 * miles * units) AS least_cost,
       CASE WHEN sum(sales) <> 0 THEN 100 * sum(0.05 * distance_miles * units) / sum(sales) END AS margin_points_lost
FROM processed JOIN nearest USING (state_province)
WHERE distance_miles IS NOT NULL AND units IS NOT NULL
GROUP BY current_factory, region"""
)
