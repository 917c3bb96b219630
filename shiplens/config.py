"""Parameters of the built lead time, adjusted profit and recommendation rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Model parameters shared by the preparation and scenario jobs.

    The defaults are this library's own choices for data that carries no real
    delivery times: lead time is built from distance, the ship mode's handling
    delay and speed, and repeatable Gaussian noise.
    """

    cost_per_unit_mile: float = 0.05
    sigma: float = 0.4
    seed: int = 42
    lead_floor_days: float = 0.1
    earth_radius_miles: float = 3958.8
    # Confidence is volume / (volume + confidence_volume).
    confidence_volume: float = 100.0
    # Profit change (percent of sales) below which a move is high risk.
    high_risk_below_pct: float = -5.0
    priority: float = 0.5
    score_decimals: int = 9
    train_fraction: float = 0.8


DEFAULT = Settings()


def check_priority(priority: float) -> float:
    """Return priority as a float, rejecting values outside [0, 1]."""
    p = float(priority)
    if not 0.0 <= p <= 1.0:
        raise ValueError(f"priority must lie in [0, 1], got {priority!r}")
    return p
