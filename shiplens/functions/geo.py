"""Great-circle distance as a native Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def haversine_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Haversine distance in miles between two points given in degrees.

    ``2 R atan2(sqrt(a), sqrt(1 - a))`` with ``1 - a`` floored at 0 so that
    rounding at antipodal points cannot produce a NaN. Null when any
    coordinate is null.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(1.0) - a, F.lit(0.0))))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The same distance as SQL text (DuckDB dialect), for reference queries."""
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 3958.8 * atan2(sqrt({a}), sqrt(CASE WHEN 1 - {a} > 0 THEN 1 - {a} ELSE 0 END)))"
