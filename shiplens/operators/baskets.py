"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.operators.scenarios import RECOMMENDATIONS_CTE
from shiplens.sources.tables import Network


def baskets(processed: DataFrame) -> DataFrame:
    """Each set of products that orders consist of, in binary order, with the number of such orders.

    A product counts once per order, so no order is larger than the catalogue.
    """
    products = F.sort_array(F.collect_set("product_name")).alias("products")
    return processed.groupBy("order_id").agg(products).groupBy("products").agg(F.count("*").alias("orders"))


def co_ordered_products(counted: DataFrame, recommendations: DataFrame, network: Network) -> DataFrame:
    """Pairs of products from different factories that occur together in an order.

    ``lift`` above 1 means together more often than by chance. ``joined_by_plan``
    tells whether the recommendations would make both in one factory, so that
    their orders ship in one parcel. ``counted`` is the result of
    :func:`baskets`; it is read more than once and should be a saved table.
    """
    single = counted.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    made = network.dim("products").select(F.col("product_name").alias("product"), F.col("current_factory").alias("factory"))
    planned = recommendations.select(F.col("product_name").alias("product"), F.col("recommended_factory").alias("planned"))
    known = single.join(made, "product").join(planned, "product", "left")
    first = counted.where(F.size("products") > 1).select(F.posexplode("products").alias("at", "product_a"), "products", "orders")
    both = first.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"), "orders")
    pairs = both.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(known.toDF(f"product_{side}", f"orders_{side}", f"factory_{side}", f"planned_{side}"), f"product_{side}")
    total = counted.agg(F.sum("orders").alias("total"))
    lift = F.col("orders_together") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    joined = F.coalesce(F.col("planned_a") == F.col("planned_b"), F.lit(False))
    columns = ["product_a", "product_b", "factory_a", "factory_b", "orders_together", "orders_a", "orders_b"]
    return pairs.where("factory_a <> factory_b").crossJoin(F.broadcast(total)).select(*columns, lift.alias("lift"), joined.alias("joined_by_plan"))


CO_ORDERED_PRODUCTS_SQL = (
    RECOMMENDATIONS_CTE
    + """, bought AS (SELECT DISTINCT order_id, product_name, current_factory FROM processed),
single AS (SELECT product_name, count(*) AS orders FROM bought GROUP BY product_name)
SELECT a.product_name AS product_a, b.product_name AS product_b, a.current_factory AS factory_a, b.current_factory AS factory_b,
       count(*) AS orders_together, any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM processed) / (any_value(sa.orders) * any_value(sb.orders)) AS lift,
       any_value(ra.recommended_factory) = any_value(rb.recommended_factory) AS joined_by_plan
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_name < b.product_name AND a.current_factory <> b.current_factory
JOIN single sa ON sa.product_name = a.product_name JOIN single sb ON sb.product_name = b.product_name
JOIN recs ra ON ra.product_name = a.product_name JOIN recs rb ON rb.product_name = b.product_name
GROUP BY ALL"""
)
