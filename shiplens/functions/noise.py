"""Repeatable per-row randomness keyed by seed and row id.

``F.rand`` and ``randomSplit`` depend on partitioning, so results would change
when the cluster or the file layout changes. These expressions hash the seed,
a tag and the row id instead, giving the same value for a row wherever it is
computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_uniform(seed: int, tag: str, key: Column) -> Column:
    """Uniform value in (0, 1): ``(h + 0.5) / 2^32``.

    ``h`` is the unsigned integer read from the first 8 hex digits of
    ``md5('<seed>:<tag>:<key>')``, with the key written in decimal.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)


def standard_normal(seed: int, key: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = unit_uniform(seed, "u1", key)
    u2 = unit_uniform(seed, "u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def unit_uniform_sql(tag: str, seed: int = 42, key: str = "row_id") -> str:
    """The same uniform as SQL text (DuckDB dialect), for reference queries."""
    digest = f"md5('{seed}:{tag}:' || CAST({key} AS VARCHAR))"
    return f"((CAST('0x' || substr({digest}, 1, 8) AS UBIGINT) + 0.5) / 4294967296.0)"
