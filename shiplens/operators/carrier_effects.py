"""Each carrier's own delay, apart from what it is given to carry.

A carrier with far destinations or slow ship modes looks slow. Here all
deliveries are explained at once by ship mode, distance (at each mode's own
speed), region and carrier; what is left to the carrier is its own. This is a
least-squares fit with carriers as fixed effects. They are taken out by means
per carrier, so the equations to solve are only as many as there are modes and
regions, and carriers may be any number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.operators.deliveries import delivery_totals

EFFECT_SCHEMA = "carrier string, deliveries long, mean_days double, own_delay_days double, standard_error double"
#: Share of a condition's variation below which it counts as none.
TOLERANCE = 1e-9


def carrier_totals(delivered: DataFrame) -> DataFrame:
    """Sums over deliveries per carrier, ship mode and region; those of unknown distance are left out."""
    return delivery_totals(delivered, "carrier", "ship_mode", "region")


def _conditions(modes: list[str | None], regions: list[str | None]) -> Column:
    """Per carrier: deliveries by mode, miles by mode, and deliveries by region, in one array."""

    def total(value: str, key: str, level: str | None) -> Column:
        return F.sum(F.when(F.col(key).eqNullSafe(F.lit(level)), F.col(value)).otherwise(0).cast("double"))

    return F.array(*[total(value, "ship_mode", mode) for value in ("n", "miles") for mode in modes], *[total("n", "region", region) for region in regions])


def _products(pairs: list, modes: list[str | None], regions: list[str | None]) -> np.ndarray:
    """Sums of products of all conditions, and of delivery days as the last one, over all deliveries."""
    size = 2 * len(modes) + len(regions) + 1
    out = np.zeros((size, size))
    for r in pairs:
        mode = modes.index(r["ship_mode"])
        at = [mode, len(modes) + mode, 2 * len(modes) + regions.index(r["region"]), size - 1]
        out[np.ix_(at, at)] += [
            [r["n"], r["miles"], r["n"], r["days"]],
            [r["miles"], r["miles_miles"], r["miles"], r["miles_days"]],
            [r["n"], r["miles"], r["n"], r["days"]],
            [r["days"], r["miles_days"], r["days"], r["days_days"]],
        ]
    return out


def _products_of_means(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same sums with each delivery replaced by its carrier's mean, for the carriers of a task."""
    carriers, total = 0, 0.0
    for frame in frames:
        if len(frame):
            sums = np.column_stack([np.stack(frame["conditions"]), frame["days"]])
            carriers += len(frame)
            total = total + (sums.T / frame["deliveries"].to_numpy()) @ sums
    if carriers:
        yield pd.DataFrame({"carriers": [carriers], "products": [total.ravel()]})


def carrier_effects(totals: DataFrame) -> DataFrame:
    """Days that each carrier takes longer than the busiest one would for the same deliveries.

    Per carrier: deliveries, their mean days, ``own_delay_days`` (0 for the
    busiest carrier, below 0 for a faster one) and its ``standard_error``: a delay
    of less than two of these may be chance. A carrier whose modes or regions
    nobody else serves can't be told from them, and has neither figure. Reports
    without a carrier count as one carrier, and orders without a region as one
    region. No deliveries give an empty table. ``totals`` come from
    ``carrier_totals``; they are read several times and should be a saved table.
    """
    sums = ["n", "days", "days_days", "miles", "miles_miles", "miles_days"]
    pairs = totals.groupBy("ship_mode", "region").agg(*[F.sum(c).alias(c) for c in sums]).collect()
    if not pairs:
        return totals.sparkSession.createDataFrame([], EFFECT_SCHEMA)
    modes, regions = (list({r[key]: None for r in pairs}) for key in ("ship_mode", "region"))
    carriers = totals.groupBy("carrier").agg(F.sum("n").alias("deliveries"), F.sum("days").alias("days"), _conditions(modes, regions).alias("conditions"))
    busiest = carriers.orderBy(F.col("carrier").isNull(), F.col("deliveries").desc(), "carrier").first()

    parts = carriers.mapInPandas(_products_of_means, "carriers long, products array<double>").collect()
    everything = _products(pairs, modes, regions)
    within = everything - sum(np.reshape(part["products"], everything.shape) for part in parts)

    # Conditions depend on each other (every delivery has one mode and one region), so the inverse skips what is no variation.
    scale = np.sqrt(np.maximum(everything.diagonal()[:-1], TOLERANCE))
    variation, axes = np.linalg.eigh(within[:-1, :-1] / np.outer(scale, scale))
    told = variation > TOLERANCE
    inverse = (axes[:, told] / variation[told]) @ axes[:, told].T / np.outer(scale, scale)
    untold = axes[:, ~told] / scale[:, None] * np.sqrt(sum(r["n"] for r in pairs))
    weights = inverse @ within[:-1, -1]
    freedom = sum(r["n"] for r in pairs) - sum(part["carriers"] for part in parts) - told.sum()
    noise = max(within[-1, -1] - weights @ within[:-1, -1], 0.0) / freedom if freedom > 0 else np.nan
    own, own_n, own_days = np.array(busiest["conditions"]) / busiest["deliveries"], busiest["deliveries"], busiest["days"] / busiest["deliveries"]

    def effects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            n = frame["deliveries"].to_numpy(float)
            mean = frame["days"].to_numpy(float) / n
            apart = np.stack(frame["conditions"]) / n[:, None] - own
            same = (frame["carrier"] == busiest["carrier"]) | (frame["carrier"].isna() & (busiest["carrier"] is None))
            variance = noise * (1 / n + 1 / own_n + ((apart @ inverse) * apart).sum(axis=1))
            known = (np.abs(apart @ untold) < 1e-4).all(axis=1)
            delay = np.where(known, mean - own_days - apart @ weights, np.nan)
            error = np.where(known, np.where(same, 0.0, np.sqrt(variance)), np.nan)
            yield pd.DataFrame({"carrier": frame["carrier"], "deliveries": frame["deliveries"], "mean_days": mean, "own_delay_days": delay, "standard_error": error})

    found = carriers.mapInPandas(effects, EFFECT_SCHEMA)
    return found.select("carrier", "deliveries", "mean_days", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("own_delay_days", "standard_error")])
