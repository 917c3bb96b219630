"""Data-quality checks over raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.operators.prepare import CURRENT_LINES_CTE
from shiplens.sources.tables import Network

# Order-line key columns matched exactly against a network table.
MATCHED_KEYS = [
    ("state_province", "destinations"),
    ("product_name", "products"),
    ("ship_mode", "ship_modes"),
]


def with_match_flags(lines: DataFrame, network: Network) -> DataFrame:
    """Add ``_known_<key>`` (true or null) for each key matched against the network."""
    out = lines
    for key, table in MATCHED_KEYS:
        keys = network.dim(table).select(key, F.lit(True).alias(f"_known_{key}"))
        out = out.join(keys, key, "left")
    return out


def unmatched_keys(current: DataFrame, network: Network) -> DataFrame:
    """Every key value (null included) that matches no network key, with its row count.

    One scan: each line emits up to three (key_name, key_value) pairs, which
    are counted with a partial aggregate before the shuffle.
    """
    flagged = with_match_flags(current.select(*[k for k, _ in MATCHED_KEYS]), network)
    misses = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(f"_known_{key}").isNull(),
                    F.struct(F.lit(key).alias("key_name"), F.col(key).alias("key_value")),
                )
                for key, _ in MATCHED_KEYS
            ]
        )
    )
    return (
        flagged.select(F.explode(misses).alias("m"))
        .groupBy(F.col("m.key_name").alias("key_name"), F.col("m.key_value").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


AUDIT_CHECKS = [
    "repeated_row",
    "superseded_version",
    "unknown_destination",
    "unknown_product",
    "unknown_ship_mode",
    "null_region",
    "null_division",
    "null_units",
    "null_gross_profit",
    "null_ship_date",
    "zero_sales",
    "ship_before_order",
]


def order_quality_audit(order_lines: DataFrame, network: Network) -> DataFrame:
    """Count each kind of defect; every check appears, with 0 when clean.

    Rows equal in row_id and ingested_at are identical copies. They are counted
    first, and the loads of each row_id after them, so no task ever holds the
    loads of a line together: counts, the latest load time and its checks (a
    bit each) take the same space however often a line was loaded.
    """
    flagged = with_match_flags(
        order_lines.select(
            "row_id",
            "ingested_at",
            "state_province",
            "product_name",
            "ship_mode",
            "region",
            "division",
            "units",
            "gross_profit",
            "ship_date",
            "order_date",
            "sales",
        ),
        network,
    )
    line_checks = {
        "unknown_destination": F.col("_known_state_province").isNull(),
        "unknown_product": F.col("_known_product_name").isNull(),
        "unknown_ship_mode": F.col("_known_ship_mode").isNull(),
        "null_region": F.col("region").isNull(),
        "null_division": F.col("division").isNull(),
        "null_units": F.col("units").isNull(),
        "null_gross_profit": F.col("gross_profit").isNull(),
        "null_ship_date": F.col("ship_date").isNull(),
        "zero_sales": F.coalesce(F.col("sales") == 0, F.lit(False)),
        "ship_before_order": F.coalesce(F.col("ship_date") < F.col("order_date"), F.lit(False)),
    }
    bits = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(line_checks.values())), F.lit(0))
    loads = flagged.groupBy("row_id", "ingested_at").agg(F.count(F.lit(1)).alias("_rows"), F.max(bits).alias("_checks"))
    lines = loads.groupBy("row_id").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_loads"), F.max_by("_checks", "ingested_at").alias("_latest"))
    stats = lines.agg(
        F.coalesce(F.sum(F.col("_rows") - F.col("_loads")), F.lit(0)).alias("repeated_row"),
        F.coalesce(F.sum(F.col("_loads") - 1), F.lit(0)).alias("superseded_version"),
        *[F.count_if(F.col("_latest").bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate(line_checks)],
    )
    pairs = ", ".join(f"'{c}', cast({c} as bigint)" for c in AUDIT_CHECKS)
    return stats.selectExpr(f"stack({len(AUDIT_CHECKS)}, {pairs}) as (check, rows)")


# Reference SQL (DuckDB) for the quality checks over raw order lines.

UNMATCHED_KEYS_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """
SELECT 'state_province' AS key_name, state_province AS key_value, count(*) AS rows FROM current_lines c
WHERE NOT EXISTS (SELECT 1 FROM destinations d WHERE d.state_province = c.state_province) GROUP BY state_province
UNION ALL
SELECT 'product_name', product_name, count(*) FROM current_lines c
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name = c.product_name) GROUP BY product_name
UNION ALL
SELECT 'ship_mode', ship_mode, count(*) FROM current_lines c
WHERE NOT EXISTS (SELECT 1 FROM ship_modes m WHERE m.ship_mode = c.ship_mode) GROUP BY ship_mode"""
)

ORDER_QUALITY_AUDIT_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """, totals AS (
  SELECT count(*) AS all_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
         (SELECT count(DISTINCT row_id) FROM order_lines) AS ids
  FROM order_lines
), cur AS (
  SELECT
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM destinations d WHERE d.state_province = c.state_province)) AS unknown_destination,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name = c.product_name)) AS unknown_product,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ship_modes m WHERE m.ship_mode = c.ship_mode)) AS unknown_ship_mode,
    count(*) FILTER (WHERE region IS NULL) AS null_region,
    count(*) FILTER (WHERE division IS NULL) AS null_division,
    count(*) FILTER (WHERE units IS NULL) AS null_units,
    count(*) FILTER (WHERE gross_profit IS NULL) AS null_gross_profit,
    count(*) FILTER (WHERE ship_date IS NULL) AS null_ship_date,
    count(*) FILTER (WHERE sales = 0) AS zero_sales,
    count(*) FILTER (WHERE ship_date < order_date) AS ship_before_order
  FROM current_lines c
)
SELECT 'repeated_row' AS "check", all_rows - distinct_rows AS rows FROM totals
UNION ALL SELECT 'superseded_version', distinct_rows - ids FROM totals
UNION ALL SELECT 'unknown_destination', unknown_destination FROM cur
UNION ALL SELECT 'unknown_product', unknown_product FROM cur
UNION ALL SELECT 'unknown_ship_mode', unknown_ship_mode FROM cur
UNION ALL SELECT 'null_region', null_region FROM cur
UNION ALL SELECT 'null_division', null_division FROM cur
UNION ALL SELECT 'null_units', null_units FROM cur
UNION ALL SELECT 'null_gross_profit', null_gross_profit FROM cur
UNION ALL SELECT 'null_ship_date', null_ship_date FROM cur
UNION ALL SELECT 'zero_sales', zero_sales FROM cur
UNION ALL SELECT 'ship_before_order', ship_before_order FROM cur"""
)

ASSIGN_FACTORIES_SQL = (
    "WITH "
    + CURRENT_LINES_CTE
    + """
SELECT c.row_id, c.product_name, p.current_factory FROM current_lines c
LEFT JOIN products p ON c.product_name = p.product_name"""
)
