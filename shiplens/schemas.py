"""Declared schemas of the input tables and column lists of derived tables."""

from pyspark.sql import types as T

ORDER_LINES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("units", T.LongType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DESTINATIONS = T.StructType(
    [
        T.StructField("state_province", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

FACTORIES = T.StructType(
    [
        T.StructField("factory", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("current_factory", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]
)

SHIP_MODES = T.StructType(
    [
        T.StructField("ship_mode", T.StringType()),
        T.StructField("base_days", T.DoubleType()),
        T.StructField("miles_per_day", T.DoubleType()),
    ]
)

TABLES = {
    "order_lines": ORDER_LINES,
    "destinations": DESTINATIONS,
    "factories": FACTORIES,
    "products": PRODUCTS,
    "ship_modes": SHIP_MODES,
}

# Raw order-line columns kept in processed orders, in output order.
PROCESSED_RAW_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "state_province",
    "region",
    "division",
    "product_name",
    "sales",
    "units",
    "gross_profit",
]

DERIVED_COLUMNS = [
    "current_factory",
    "distance_miles",
    "lead_time_days",
    "adjusted_gross_profit",
    "profit_margin_pct",
]

PROCESSED_COLUMNS = PROCESSED_RAW_COLUMNS + DERIVED_COLUMNS

PROCESSED_ORDERS = T.StructType(
    [f for f in ORDER_LINES.fields if f.name in PROCESSED_RAW_COLUMNS]
    + [
        T.StructField("current_factory", T.StringType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("lead_time_days", T.DoubleType()),
        T.StructField("adjusted_gross_profit", T.DoubleType()),
        T.StructField("profit_margin_pct", T.DoubleType()),
    ]
)

RECOMMENDATION_COLUMNS = [
    "product_name",
    "current_factory",
    "recommended_factory",
    "action",
    "lead_time_change_pct",
    "profit_change_pct",
    "confidence_score",
    "risk_flag",
]

RECOMMENDATIONS = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("current_factory", T.StringType()),
        T.StructField("recommended_factory", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("lead_time_change_pct", T.DoubleType()),
        T.StructField("profit_change_pct", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("risk_flag", T.StringType()),
    ]
)

ROUTE_KEYS = ["current_factory", "region", "ship_mode"]
