"""Observed delivery times from carriers' reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.sources.tables import Network

DELIVERY_COLUMNS = ["row_id", "order_date", "current_factory", "region", "ship_mode", "distance_miles", "carrier", "delivered_at", "delivery_days"]
DAY_MICROSECONDS = 86_400_000_000
NOT_DELIVERED = "not delivered"


def judge_reports(deliveries: DataFrame, processed: DataFrame) -> DataFrame:
    """The latest report of every order line, with its order, and the ``reason`` it cannot be used.

    ``delivery_days`` runs from the start of the order date (UTC). ``reason``
    is null for a usable report, else the first that applies: no processed
    order, not delivered, delivered before ordered.
    """
    latest = Window.partitionBy("row_id").orderBy(F.col("reported_at").desc())
    reports = deliveries.withColumn("rank", F.row_number().over(latest)).where("rank = 1").select("row_id", "carrier", "delivered_at", "reported_at")
    orders = processed.select("row_id", "order_date", "current_factory", "region", "ship_mode", "distance_miles", F.lit(True).alias("known"))
    days = F.unix_micros(F.col("delivered_at").cast("timestamp")) / DAY_MICROSECONDS - F.unix_date("order_date")
    reason = (
        F.when(F.col("known").isNull(), "no processed order")
        .when(F.col("delivered_at").isNull(), NOT_DELIVERED)
        .when(days < 0, "delivered before ordered")
    )
    return reports.join(orders, "row_id", "left").select(*DELIVERY_COLUMNS[:-1], days.alias("delivery_days"), "reported_at", reason.alias("reason"))


def usable_reports(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(*DELIVERY_COLUMNS)


def _calendar_days(moment: str) -> Column:
    """Whole days (UTC) from the order date to a timestamp."""
    return (F.floor(F.unix_micros(F.col(moment).cast("timestamp")) / DAY_MICROSECONDS) - F.unix_date("order_date")).cast("int")


def delivery_survival(judged: DataFrame) -> DataFrame:
    """Share of order lines still waiting after each day, per carrier (Kaplan-Meier).

    A line that was never handed over counts as waiting until its latest
    report, and no longer: leaving it out would make the carrier look faster,
    and counting it for ever slower. Per carrier and day: lines at risk on that
    day, lines delivered, undelivered lines last seen, and the share of lines
    still waiting afterwards. Only days on which something happened appear.
    """
    delivered = F.col("reason").isNull()
    day = F.when(delivered, _calendar_days("delivered_at")).otherwise(_calendar_days("reported_at"))
    lines = judged.where(delivered | (F.col("reason") == NOT_DELIVERED)).select("carrier", delivered.alias("delivered"), day.alias("day")).where("day >= 0")
    days = lines.groupBy("carrier", "day").agg(F.count_if("delivered").alias("delivered"), F.count_if(~F.col("delivered")).alias("last_seen_waiting"))
    later = Window.partitionBy("carrier").orderBy(F.col("day").desc())
    at_risk = F.sum(F.col("delivered") + F.col("last_seen_waiting")).over(later)
    earlier = Window.partitionBy("carrier").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(earlier)
    return days.withColumn("at_risk", at_risk).select("carrier", "day", "at_risk", "delivered", "last_seen_waiting", waiting.alias("waiting_share"))


def delivery_totals(delivered: DataFrame, *keys: Column | str) -> DataFrame:
    """Sums over deliveries of known distance per group, from which lines and means follow."""
    days, miles = F.col("delivery_days"), F.col("distance_miles")
    return (
        delivered.where(miles.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(days).alias("days"),
            F.sum(days * days).alias("days_days"),
            F.sum(miles).alias("miles"),
            F.sum(miles * miles).alias("miles_miles"),
            F.sum(miles * days).alias("miles_days"),
            F.min(miles).alias("nearest"),
            F.max(miles).alias("farthest"),
        )
    )


def carrier_month_totals(delivered: DataFrame) -> DataFrame:
    """Sums over deliveries per carrier, order month and ship mode."""
    return delivery_totals(delivered, "carrier", F.trunc("order_date", "month").alias("month"), "ship_mode")


def mode_lines(totals: DataFrame) -> DataFrame:
    """Each ship mode's least-squares line of delivery days on distance, from sums over groups of deliveries."""
    n, days, miles = F.sum("n"), F.sum("days"), F.sum("miles")
    has_line = F.min("nearest") < F.max("farthest")
    slope = F.when(has_line, (F.sum("miles_days") - miles * days / n) / (F.sum("miles_miles") - miles * miles / n)).otherwise(0.0)
    return totals.groupBy("ship_mode").agg(slope.alias("slope"), (days / n).alias("mean_days"), (miles / n).alias("mean_miles"))


def carrier_performance(totals: DataFrame) -> DataFrame:
    """Observed against expected delivery days per carrier and order month.

    What is expected of a delivery is its ship mode's least-squares line over
    all deliveries, at its distance. The line is the same for all, so the mean
    expectation of a group follows from its mean distance. ``excess_days`` above
    0 means slower than expected; ``network_excess_days`` is the same for all
    carriers of the month together. ``totals`` is read more than once and
    should be a saved table.
    """
    lines = mode_lines(totals)
    expected = F.col("n") * F.col("mean_days") + F.col("slope") * (F.col("miles") - F.col("n") * F.col("mean_miles"))
    known = totals.join(lines, totals["ship_mode"].eqNullSafe(lines["ship_mode"])).withColumn("expected", expected)
    months = known.groupBy("carrier", "month").agg(F.sum("n").alias("deliveries"), F.sum("days").alias("days"), F.sum("expected").alias("expected"))
    everyone = Window.partitionBy("month")
    return months.select(
        "carrier",
        "month",
        "deliveries",
        (F.col("days") / F.col("deliveries")).alias("observed_days"),
        (F.col("expected") / F.col("deliveries")).alias("expected_days"),
        ((F.col("days") - F.col("expected")) / F.col("deliveries")).alias("excess_days"),
        (F.sum(F.col("days") - F.col("expected")).over(everyone) / F.sum("deliveries").over(everyone)).alias("network_excess_days"),
    )


def calibrate_ship_modes(delivered: DataFrame, network: Network) -> DataFrame:
    """Handling delay and transit speed of each ship mode, fitted to observed deliveries.

    The least-squares line of delivery days on distance gives the delay at
    distance 0 and, from its slope, the miles per day; ``residual_days`` is the
    spread around the line. A mode with fewer than two distinct distances has
    no line, and one whose deliveries don't take longer over distance no speed.
    """
    days, miles = F.col("delivery_days"), F.col("distance_miles")
    has_line = F.min(miles) < F.max(miles)
    unexplained = F.regr_syy(days, miles) - F.regr_sxy(days, miles) * F.regr_slope(days, miles)
    lines = (
        delivered.where(miles.isNotNull())
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.when(has_line, F.regr_intercept(days, miles)).alias("fitted_base_days"),
            F.when(has_line, F.regr_slope(days, miles)).alias("slope"),
            F.when(has_line, F.sqrt(F.greatest(unexplained, F.lit(0.0)) / F.count(F.lit(1)))).alias("residual_days"),
        )
    )
    return network.ship_modes.join(lines, "ship_mode", "left").select(
        "ship_mode",
        "base_days",
        "miles_per_day",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        "fitted_base_days",
        F.when(F.col("slope") > 0, 1 / F.col("slope")).alias("fitted_miles_per_day"),
        "residual_days",
    )


# Reference SQL (DuckDB); ``processed`` is the query that prepares the orders.
DELIVERY_TIMES_SQL = """
WITH processed AS ({processed}),
latest AS (
  SELECT DISTINCT row_id, carrier, delivered_at FROM deliveries
  QUALIFY rank() OVER (PARTITION BY row_id ORDER BY reported_at DESC) = 1)
SELECT p.row_id, p.order_date, p.current_factory, p.region, p.ship_mode, p.distance_miles, l.carrier, l.delivered_at,
  (epoch_us(l.delivered_at) / 86400000000.0) - date_diff('day', DATE '1970-01-01', p.order_date) AS delivery_days
FROM latest l JOIN processed p USING (row_id)
WHERE epoch_us(l.delivered_at) / 86400000000.0 >= date_diff('day', DATE '1970-01-01', p.order_date)
"""

SHIP_MODE_CALIBRATION_SQL = """
WITH delivered AS ({delivered}),
lines AS (
  SELECT ship_mode, count(*) AS n, regr_intercept(delivery_days, distance_miles) AS a,
         regr_slope(delivery_days, distance_miles) AS b, count(DISTINCT distance_miles) AS distances
  FROM delivered WHERE distance_miles IS NOT NULL GROUP BY ship_mode),
spread AS (
  SELECT ship_mode, stddev_pop(delivery_days - a - b * distance_miles) AS residual_days
  FROM delivered JOIN lines USING (ship_mode) WHERE distance_miles IS NOT NULL GROUP BY ship_mode)
SELECT m.ship_mode, m.base_days, m.miles_per_day, coalesce(n, 0) AS deliveries,
       CASE WHEN distances > 1 THEN a END AS fitted_base_days,
       CASE WHEN distances > 1 AND b > 0 THEN 1 / b END AS fitted_miles_per_day,
       CASE WHEN distances > 1 THEN residual_days END AS residual_days
FROM ship_modes m LEFT JOIN lines USING (ship_mode) LEFT JOIN spread USING (ship_mode)
"""

DELIVERY_SURVIVAL_SQL = """
WITH processed AS ({processed}),
latest AS (
  SELECT DISTINCT row_id, carrier, delivered_at, reported_at FROM deliveries
  QUALIFY rank() OVER (PARTITION BY row_id ORDER BY reported_at DESC) = 1),
lines AS (
  SELECT carrier, delivered_at IS NOT NULL AS done,
         CAST(floor(epoch_us(coalesce(delivered_at, reported_at)) / 86400000000.0) - date_diff('day', DATE '1970-01-01', order_date) AS INT) AS day
  FROM latest JOIN processed USING (row_id)),
days AS (
  SELECT carrier, day, count(*) FILTER (WHERE done) AS delivered, count(*) FILTER (WHERE NOT done) AS last_seen_waiting
  FROM lines WHERE day >= 0 GROUP BY ALL),
risk AS (
  SELECT *, (SELECT sum(b.delivered + b.last_seen_waiting) FROM days b WHERE b.carrier IS NOT DISTINCT FROM a.carrier AND b.day >= a.day) AS at_risk
  FROM days a)
SELECT carrier, day, CAST(at_risk AS BIGINT) AS at_risk, delivered, last_seen_waiting,
       (SELECT product(1 - b.delivered / b.at_risk) FROM risk b WHERE b.carrier IS NOT DISTINCT FROM a.carrier AND b.day <= a.day) AS waiting_share
FROM risk a
"""

CARRIER_PERFORMANCE_SQL = """
WITH delivered AS (SELECT * FROM ({delivered}) WHERE distance_miles IS NOT NULL),
lines AS (
  SELECT ship_mode, count(DISTINCT distance_miles) > 1 AS has_line, avg(delivery_days) AS mean_days,
         regr_intercept(delivery_days, distance_miles) AS a, regr_slope(delivery_days, distance_miles) AS b
  FROM delivered GROUP BY ship_mode),
expected AS (
  SELECT carrier, CAST(date_trunc('month', order_date) AS DATE) AS month, delivery_days,
         CASE WHEN has_line THEN a + b * distance_miles ELSE mean_days END AS expected
  FROM delivered JOIN lines USING (ship_mode)),
months AS (SELECT month, avg(delivery_days - expected) AS network_excess_days FROM expected GROUP BY month)
SELECT carrier, month, count(*) AS deliveries, avg(delivery_days) AS observed_days, avg(expected) AS expected_days,
       avg(delivery_days) - avg(expected) AS excess_days, any_value(network_excess_days) AS network_excess_days
FROM expected JOIN months USING (month) GROUP BY carrier, month
"""
