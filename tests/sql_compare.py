"""Compare a Spark result with a DuckDB reference query over the same Parquet tables.

Used by the test-suite: rows are matched as multisets after rounding floats
to a relative tolerance, so row order and last-bit float differences (sums
taken in another order) do not count as mismatches.
"""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

TABLE_NAMES = ["order_lines", "deliveries", "destinations", "factories", "products", "ship_modes"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    return v


def compare(spark_rows, spark_cols, ref_rows, ref_cols, digits: int = 9):
    """Return a list of problems (empty when the results agree)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in ref_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        problems.append(f"{sum((a - b).values())} spark-only rows e.g. {only_a}")
        problems.append(f"{sum((b - a).values())} reference-only rows e.g. {only_b}")
    return problems
