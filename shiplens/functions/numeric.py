"""Null-safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even on the scaled binary value, as numpy does."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when the divisor is 0 or null (no error under ANSI)."""
    return F.when(den != 0, num / den)


def decimal_text(x: Column, places: int) -> Column:
    """The rounded number as text with that many decimals; null stays null."""
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", round_half_even(x, places)))


def signed_percent_text(x: Column) -> Column:
    """Text such as ``+12.3%`` with one decimal; null stays null."""
    return F.when(x.isNotNull(), F.format_string("%+.1f%%", F.rint(x * 10) / 10))
