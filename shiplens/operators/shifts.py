"""Dates on which a route's delivery times shifted to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.operators.deliveries import delivery_totals, mode_lines
from shiplens.schemas import ROUTE_KEYS

SHIFT_SCHEMA = (
    "current_factory string, region string, ship_mode string, changed_on date, excess_days_before double, "
    "excess_days_after double, deliveries_before long, deliveries_after long"
)
#: Smallest day-to-day variance assumed, so that rounding is never taken for a shift.
LEAST_NOISE = 1e-12


def route_day_totals(delivered: DataFrame) -> DataFrame:
    """Sums over deliveries per route and order date; deliveries without a route or distance are left out.

    The only step that reads deliveries: its result has at most one row per route and calendar day.
    """
    return delivery_totals(delivered.dropna(subset=ROUTE_KEYS), *ROUTE_KEYS, "order_date")


def segment_starts(day: np.ndarray, n: np.ndarray, total: np.ndarray, min_days: int, min_deliveries: int, penalty: float) -> list[int]:
    """Where each level of a daily series begins (0 first), by exact dynamic programming.

    ``day`` ascends; ``n`` and ``total`` are each day's count and sum. Chosen are the
    levels with the least squared error, where each level beyond the first costs
    ``penalty`` x log(number of days) x the noise variance, and each spans ``min_days``
    and holds ``min_deliveries`` or more. A series too short for that is one level.
    The noise is taken from neighbouring days, which a shift hardly touches.
    """
    size = len(day)
    if size < 2:
        return [0]
    step = np.diff(total / n) ** 2 / (1 / n[1:] + 1 / n[:-1])
    price = penalty * np.log(size) * max(step.mean(), LEAST_NOISE)
    counts, sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, total**2 / n))
    best, start = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
    best[0] = -price
    for end in range(1, size + 1):
        # How many of the days are early enough to begin a level that ends here.
        long_enough = np.searchsorted(day, day[end - 1] - min_days + 1, side="right")
        begins = min(long_enough, np.searchsorted(counts, counts[end] - min_deliveries, side="right"), end)
        if begins:
            error = squares[end] - squares[:begins] - (sums[end] - sums[:begins]) ** 2 / (counts[end] - counts[:begins])
            cost = best[:begins] + error + price
            start[end] = cost.argmin()
            best[end] = cost[start[end]]
    found, end = [], size
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def route_change_points(totals: DataFrame, min_days: int = 30, min_deliveries: int = 10, penalty: float = 3.0) -> DataFrame:
    """One row per shift of a route's delivery times; a steady route has none.

    Judged is the excess over what the ship mode's least-squares line expects at
    the delivery's distance, so that a change of destinations is no shift.
    ``changed_on`` is the first order date at the new level. The figures before and
    after reach to the neighbouring shifts. A level lasts ``min_days`` and holds
    ``min_deliveries`` at least, so that a few stray parcels are none. ``totals``
    come from ``route_day_totals``; they are read twice and should be a saved table.
    """
    excess = F.col("days") - F.col("n") * F.col("mean_days") - F.col("slope") * (F.col("miles") - F.col("n") * F.col("mean_miles"))
    series = totals.join(F.broadcast(mode_lines(totals)), "ship_mode").select(*ROUTE_KEYS, "order_date", "n", excess.alias("excess"))

    def shifts(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("order_date", ignore_index=True)
        day = pd.to_datetime(route["order_date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        n, total = route["n"].to_numpy(float), route["excess"].to_numpy(float)
        starts = segment_starts(day, n, total, min_days, min_deliveries, penalty)
        counts = np.add.reduceat(n, starts)
        level = np.add.reduceat(total, starts) / counts
        return pd.DataFrame(
            {
                **{key: route[key].iloc[0] for key in ROUTE_KEYS},
                "changed_on": route["order_date"].iloc[starts[1:]].to_numpy(),
                "excess_days_before": level[:-1],
                "excess_days_after": level[1:],
                "deliveries_before": counts[:-1].astype(np.int64),
                "deliveries_after": counts[1:].astype(np.int64),
            }
        )

    return series.groupBy(*ROUTE_KEYS).applyInPandas(shifts, SHIFT_SCHEMA)
