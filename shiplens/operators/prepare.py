"""Raw order lines to processed orders.

Each current order line is matched exactly to the network (destination,
product, ship mode); unmatched lines are quarantined with the names of the
keys that failed. Valid lines gain the product's current factory, the
great-circle distance from that factory to the destination, a built lead
time and the profit left after a per-mile shipping cost.

All lookups are broadcast hash joins against the small network tables, so
the enrichment runs in the same stage as the scan and never shuffles the
order lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens import schemas
from shiplens.config import DEFAULT, Settings
from shiplens.functions.geo import haversine_miles, haversine_sql
from shiplens.functions.noise import standard_normal, unit_uniform_sql
from shiplens.functions.times import as_utc
from shiplens.operators.versions import current_versions
from shiplens.sources.tables import Network, open_partitions

VALID = "valid"
QUARANTINED = "quarantined"
HARDLY_REPEATED = ["row_id", "order_id", "lead_time_days", "adjusted_gross_profit", "profit_margin_pct"]


def lead_time_expr(
    distance: Column, base_days: Column, miles_per_day: Column, row_id: Column, settings: Settings = DEFAULT
) -> Column:
    """``max(floor, base_days + distance / miles_per_day + sigma z)``; null without a distance."""
    # Only the cheap part is tested for null, so the noise is computed once per row.
    expected = base_days + distance / miles_per_day
    raw = expected + F.lit(settings.sigma) * standard_normal(settings.seed, row_id)
    return F.when(expected.isNotNull() & row_id.isNotNull(), F.greatest(F.lit(settings.lead_floor_days), raw))


def adjusted_profit_expr(gross_profit: Column, distance: Column, units: Column, settings: Settings = DEFAULT) -> Column:
    """Gross profit minus the shipping cost of ``units`` over ``distance`` miles."""
    return gross_profit - F.lit(settings.cost_per_unit_mile) * distance * units


def margin_pct_expr(adjusted: Column, sales: Column) -> Column:
    """Adjusted profit as a percentage of sales; null when sales is 0 or null."""
    return F.when(sales != 0, F.lit(100.0) * adjusted / sales)


def annotate_orders(order_lines: DataFrame, network: Network, settings: Settings = DEFAULT) -> DataFrame:
    """Current versions with validity, unmatched keys and all derived columns; see :func:`annotate_lines`."""
    return annotate_lines(current_versions(order_lines), network, settings)


def annotate_lines(lines: DataFrame, network: Network, settings: Settings = DEFAULT, also: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with validity, unmatched keys, all derived columns and the columns ``also``.

    Adds ``status`` ('valid' or 'quarantined') and ``unmatched_keys`` (the
    comma-separated names of the keys that match no network row, null when
    valid). Matching is exact: case, spaces and accents matter, and a null
    key never matches.
    """
    dest = network.dim("destinations").select(
        "state_province",
        F.col("lat").alias("_dest_lat"),
        F.col("lon").alias("_dest_lon"),
        F.lit(True).alias("_dest_known"),
    )
    products = network.dim("products").select(
        "product_name", "current_factory", F.lit(True).alias("_product_known")
    )
    modes = network.dim("ship_modes").select(
        "ship_mode", "base_days", "miles_per_day", F.lit(True).alias("_mode_known")
    )
    factories = network.dim("factories").select(
        F.col("factory").alias("current_factory"),
        F.col("lat").alias("_fac_lat"),
        F.col("lon").alias("_fac_lon"),
    )
    joined = (
        lines.join(dest, "state_province", "left")
        .join(products, "product_name", "left")
        .join(modes, "ship_mode", "left")
        .join(factories, "current_factory", "left")
    )
    unmatched = F.concat_ws(
        ",",
        F.when(F.col("_dest_known").isNull(), F.lit("state_province")),
        F.when(F.col("_product_known").isNull(), F.lit("product_name")),
        F.when(F.col("_mode_known").isNull(), F.lit("ship_mode")),
    )
    distance = haversine_miles(
        F.col("_fac_lat"), F.col("_fac_lon"), F.col("_dest_lat"), F.col("_dest_lon"), settings.earth_radius_miles
    )
    enriched = (
        joined.withColumn("_unmatched", unmatched)
        .withColumn("distance_miles", distance)
        .withColumn(
            "lead_time_days",
            lead_time_expr(F.col("distance_miles"), F.col("base_days"), F.col("miles_per_day"), F.col("row_id"), settings),
        )
        .withColumn(
            "adjusted_gross_profit",
            adjusted_profit_expr(F.col("gross_profit"), F.col("distance_miles"), F.col("units"), settings),
        )
        .withColumn("profit_margin_pct", margin_pct_expr(F.col("adjusted_gross_profit"), F.col("sales")))
        .withColumn("status", F.when(F.col("_unmatched") == "", F.lit(VALID)).otherwise(F.lit(QUARANTINED)))
        .withColumn("unmatched_keys", F.when(F.col("_unmatched") != "", F.col("_unmatched")))
    )
    raw_columns = [f.name for f in schemas.ORDER_LINES.fields]
    return enriched.select(*raw_columns, *schemas.DERIVED_COLUMNS, "status", "unmatched_keys", *also)


def processed_from_annotated(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("status") == VALID).select(*schemas.PROCESSED_COLUMNS)


def quarantine_from_annotated(annotated: DataFrame) -> DataFrame:
    raw_columns = [f.name for f in schemas.ORDER_LINES.fields]
    return annotated.where(F.col("status") == QUARANTINED).select(*raw_columns, "unmatched_keys")


def prepare_orders(order_lines: DataFrame, network: Network, settings: Settings = DEFAULT) -> DataFrame:
    """Processed orders: one row per valid current row_id, raw columns unchanged."""
    return processed_from_annotated(annotate_orders(order_lines, network, settings))


def order_history(order_lines: DataFrame, network: Network, as_of: str | dt.datetime | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Every valid version of every order line, with the time from and until which it was the latest.

    ``known_until`` is null for the latest version. An invalid version has no
    row, but ends the one before it. With ``as_of`` (UTC unless it says
    otherwise), only what was known at that moment is returned. The network
    tables have no history: their present rows apply throughout. Copies of a
    version lie next to each other in load order, so the last one of them is
    followed by the next version.
    """
    loads = Window.partitionBy("row_id").orderBy("ingested_at")
    versions = order_lines.withColumns({"known_from": F.col("ingested_at"), "known_until": F.lead("ingested_at").over(loads)})
    known = F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from"))
    if as_of is not None:
        moment = F.lit(as_utc(as_of))
        known = known & (F.col("known_from") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment))
    annotated = annotate_lines(versions.where(known), network, settings, also=("known_from", "known_until"))
    return annotated.where(F.col("status") == VALID).select(*schemas.PROCESSED_COLUMNS, "known_from", "known_until")


def with_distance(processed: DataFrame) -> DataFrame:
    return processed.select("row_id", "current_factory", "state_province", "distance_miles")


def with_lead_time(processed: DataFrame) -> DataFrame:
    return processed.select("row_id", "ship_mode", "distance_miles", "lead_time_days")


def with_adjusted_profit(processed: DataFrame) -> DataFrame:
    return processed.select("row_id", "adjusted_gross_profit", "profit_margin_pct")


def write_prepared(annotated: DataFrame, path: str) -> None:
    """Write processed and quarantined lines in one pass.

    The table is partitioned by ``status``, so the processed orders are the
    ``status=valid`` folder and the quarantine sits beside them; readers
    filtering on status get partition pruning. Raw columns that processed orders
    do not have are null in theirs. Columns whose values hardly repeat are
    written without a dictionary, which would only cost time.
    """
    raw_only = [f.name for f in schemas.ORDER_LINES if f.name not in schemas.PROCESSED_COLUMNS]
    stored = annotated.withColumns({name: F.when(F.col("status") != VALID, F.col(name)) for name in raw_only})
    plain = {f"parquet.enable.dictionary#{name}": "false" for name in HARDLY_REPEATED}
    with open_partitions(annotated.sparkSession, 2):
        stored.write.mode("errorifexists").options(**plain).partitionBy("status").parquet(path)


def read_processed(spark, path: str) -> DataFrame:
    """Processed orders from a table written by :func:`write_prepared`."""
    return (
        spark.read.parquet(path).where(F.col("status") == VALID).select(*schemas.PROCESSED_COLUMNS)
    )


def read_quarantine(spark, path: str) -> DataFrame:
    raw_columns = [f.name for f in schemas.ORDER_LINES.fields]
    return spark.read.parquet(path).where(F.col("status") == QUARANTINED).select(*raw_columns, "unmatched_keys")


# Reference SQL (DuckDB) for the preparation queries, row by row, over the
# input tables registered as views under their own names.


CURRENT_LINES_CTE = """current_lines AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) AS _rn FROM order_lines
  ) WHERE _rn = 1
)"""

PROCESSED_ORDERS_CTE = (
    "WITH "
    + CURRENT_LINES_CTE
    + """, located AS (
  SELECT o.row_id, o.order_id, o.order_date, o.ship_date, o.ship_mode, o.customer_id, o.state_province,
         o.region, o.division, o.product_name, o.sales, o.units, o.gross_profit, p.current_factory,
         """
    + haversine_sql("f.lat", "f.lon", "d.lat", "d.lon")
    + """ AS distance_miles,
         m.base_days, m.miles_per_day
  FROM current_lines o
  JOIN destinations d ON o.state_province = d.state_province
  JOIN products p ON o.product_name = p.product_name
  JOIN ship_modes m ON o.ship_mode = m.ship_mode
  LEFT JOIN factories f ON p.current_factory = f.factory
), built AS (
  SELECT *, base_days + distance_miles / miles_per_day + 0.4 * (sqrt(-2 * ln("""
    + unit_uniform_sql("u1")
    + """)) * cos(2 * pi() * """
    + unit_uniform_sql("u2")
    + """)) AS _raw_lead,
         gross_profit - 0.05 * distance_miles * units AS adjusted_gross_profit
  FROM located
), processed AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, state_province, region, division,
         product_name, sales, units, gross_profit, current_factory, distance_miles,
         CASE WHEN distance_miles IS NULL OR _raw_lead IS NULL THEN NULL
              WHEN _raw_lead < 0.1 THEN 0.1 ELSE _raw_lead END AS lead_time_days,
         adjusted_gross_profit,
         CASE WHEN sales <> 0 THEN 100 * adjusted_gross_profit / sales END AS profit_margin_pct
  FROM built
)
"""
)

PROCESSED_ORDERS_SQL = PROCESSED_ORDERS_CTE + "SELECT * FROM processed"
CURRENT_ORDER_LINES_SQL = "WITH " + CURRENT_LINES_CTE + " SELECT * FROM current_lines"
DISPLAY_ORDERS_SQL = PROCESSED_ORDERS_CTE + "SELECT * EXCLUDE (order_id, customer_id, gross_profit) FROM processed"
ORDER_DISTANCE_SQL = PROCESSED_ORDERS_CTE + "SELECT row_id, current_factory, state_province, distance_miles FROM processed"
ORDER_LEAD_TIME_SQL = PROCESSED_ORDERS_CTE + "SELECT row_id, ship_mode, distance_miles, lead_time_days FROM processed"
ORDER_ADJUSTED_PROFIT_SQL = (
    PROCESSED_ORDERS_CTE + "SELECT row_id, adjusted_gross_profit, profit_margin_pct FROM processed"
)

QUARANTINED_ORDERS_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """, flagged AS (
  SELECT c.*,
         concat_ws(',',
           CASE WHEN NOT EXISTS (SELECT 1 FROM destinations d WHERE d.state_province = c.state_province)
                THEN 'state_province' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name = c.product_name)
                THEN 'product_name' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM ship_modes m WHERE m.ship_mode = c.ship_mode)
                THEN 'ship_mode' END) AS unmatched_keys
  FROM current_lines c
)
SELECT * FROM flagged WHERE unmatched_keys <> ''"""
)
