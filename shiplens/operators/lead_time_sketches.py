"""Lead-time quantiles of any period from stored monthly summaries.

A summary counts orders in buckets whose bounds grow by a constant factor, so
that every value in a bucket is within ``accuracy`` of the bucket's middle.
Counts of different months simply add up: quantiles over any run of months
need the summaries alone, never the orders again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiplens.operators.frames import with_scalars
from shiplens.operators.prepare import PROCESSED_ORDERS_CTE

ACCURACY = 0.01
PERCENTILES = (50, 90, 99)


def _growth(accuracy: float) -> float:
    return (1 + accuracy) / (1 - accuracy)


def monthly_sketches(processed: DataFrame, accuracy: float = ACCURACY) -> DataFrame:
    """Orders per ship mode, order month and lead-time bucket; orders without a lead time or date are left out.

    One partial aggregate. The result grows with modes x months, with a few
    hundred buckets each.
    """
    bucket = F.ceil(F.log("lead_time_days") / math.log(_growth(accuracy))).cast("int")
    return (
        processed.where("lead_time_days > 0 AND order_date IS NOT NULL")
        .groupBy("ship_mode", F.trunc("order_date", "month").alias("month"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def trailing_quantiles(sketches: DataFrame, months: int = 12, accuracy: float = ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of lead time per ship mode over the ``months`` up to each month.

    Each is within ``accuracy`` (relative) of the order at that rank.
    ``accuracy`` must be the one that the summaries were made with.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, got {months!r}")
    growth = _growth(accuracy)
    latest = sketches.agg(F.max("month").alias("latest"))
    ends = F.explode(F.sequence("month", F.least(F.add_months("month", months - 1), "latest"), F.expr("INTERVAL 1 MONTH")))
    periods = with_scalars(sketches, latest).select("ship_mode", ends.alias("month"), "bucket", "orders").groupBy("ship_mode", "month", "bucket").agg(F.sum("orders").alias("orders"))
    period = Window.partitionBy("ship_mode", "month")
    ranked = periods.select(
        "ship_mode",
        "month",
        (2 * F.pow(F.lit(growth), F.col("bucket")) / (growth + 1)).alias("lead_time"),
        F.sum("orders").over(period).alias("orders"),
        F.sum("orders").over(period.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"),
    )
    quantiles = [F.min(F.when(F.col("up_to") * 100 >= F.col("orders") * p, F.col("lead_time"))).alias(f"p{p}") for p in PERCENTILES]
    return ranked.groupBy("ship_mode", "month", "orders").agg(*quantiles)


# Reference SQL (DuckDB): every period ranks its own orders, by the middle of each one's bucket.
TRAILING_QUANTILES_SQL = (
    PROCESSED_ORDERS_CTE
    + """, orders_in AS (
  SELECT ship_mode, CAST(date_trunc('month', order_date) AS DATE) AS month,
         2 * pow(1.01 / 0.99, ceil(ln(lead_time_days) / ln(1.01 / 0.99))) / (1.01 / 0.99 + 1) AS lead_time
  FROM processed WHERE lead_time_days > 0 AND order_date IS NOT NULL),
months AS (
  SELECT ship_mode, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM orders_in), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM orders_in GROUP BY ship_mode)
SELECT m.ship_mode, m.month, count(*) AS orders, quantile_disc(lead_time, 0.5) AS p50,
       quantile_disc(lead_time, 0.9) AS p90, quantile_disc(lead_time, 0.99) AS p99
FROM months m JOIN orders_in o ON o.ship_mode = m.ship_mode AND o.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.ship_mode, m.month"""
)
