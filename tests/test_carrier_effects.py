"""Carriers' own delays, compared with a regression over single deliveries."""

import datetime as dt

import numpy as np
import pytest

from shiplens.operators.carrier_effects import carrier_effects, carrier_totals
from shiplens.plans import jobs

COLUMNS = "row_id long, order_date date, current_factory string, region string, ship_mode string, distance_miles double, carrier string, delivery_days double"
SPEED = {"First Class": 600.0, "Standard Class": 300.0}
#: Made-up delays. The slow-looking carrier gets the far Standard Class deliveries, but is the fastest.
DELAY = {"Near Post": 0.0, "Far Freight": -0.5, "Late Lorries": 1.5, None: 0.25}


def _deliveries(spark, rows):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(i, day, "F", *row) for i, row in enumerate(rows)], COLUMNS)


def _made_up(noise):
    random = np.random.default_rng(5)
    rows = []
    for carrier, n in zip(DELAY, (900, 500, 300, 40)):
        far = carrier == "Far Freight"
        for _ in range(n):
            mode = "Standard Class" if random.random() < (0.95 if far else 0.3) else "First Class"
            region = [None, "North", "South"][random.integers(3)]
            miles = float(random.uniform(800, 3000) if far else random.uniform(50, 1200))
            days = 3 + miles / SPEED[mode] + (region == "North") + DELAY[carrier] + noise * random.normal()
            rows.append((region, mode, miles, carrier, float(days)))
    return rows


def _regression(rows):
    """Delay and standard error against the busiest carrier, from one row per delivery."""
    carriers, modes, regions = (list(dict.fromkeys(r[i] for r in rows)) for i in (3, 1, 0))
    x = np.array([[r[3] == c for c in carriers[1:]] + [r[1] == m for m in modes] + [r[2] / 1000 * (r[1] == m) for m in modes] + [r[0] == g for g in regions[1:]] for r in rows], float)
    y = np.array([r[4] for r in rows])
    inverse = np.linalg.inv(x.T @ x)
    weights = inverse @ x.T @ y
    noise = ((y - x @ weights) ** 2).sum() / (len(y) - x.shape[1])
    errors = np.sqrt(noise * inverse.diagonal())
    return {carriers[0]: (0, 0)} | {c: (weights[i], errors[i]) for i, c in enumerate(carriers[1:])}


def test_delays_equal_a_regression_over_single_deliveries(spark):
    rows = _made_up(noise=0.8)
    expected = _regression(rows)
    found = {r["carrier"]: r for r in carrier_effects(carrier_totals(_deliveries(spark, rows))).collect()}
    assert found.keys() == expected.keys()
    for carrier, (delay, error) in expected.items():
        assert found[carrier]["own_delay_days"] == pytest.approx(delay, abs=1e-6)
        assert found[carrier]["standard_error"] == pytest.approx(error, abs=1e-6)
        assert abs(delay - DELAY[carrier]) <= 4 * error
    assert found["Far Freight"]["mean_days"] > found["Late Lorries"]["mean_days"]


def test_a_carrier_with_a_mode_of_its_own_cannot_be_compared(spark):
    rows = [r for r in _made_up(noise=0.1) if r[3] in ("Near Post", "Late Lorries")]
    rows += [("North", "Same Day", 100.0 + i, "Lone Riders", 1.0 + i % 2) for i in range(20)]
    found = {r["carrier"]: r for r in carrier_effects(carrier_totals(_deliveries(spark, rows))).collect()}
    assert found["Lone Riders"]["own_delay_days"] is None and found["Lone Riders"]["standard_error"] is None
    assert found["Late Lorries"]["own_delay_days"] == pytest.approx(1.5, abs=0.05)


def test_few_or_no_deliveries(spark):
    assert carrier_effects(carrier_totals(_deliveries(spark, []))).collect() == []
    (only,) = carrier_effects(carrier_totals(_deliveries(spark, [("North", "First Class", 10.0, "Near Post", 2.0)]))).collect()
    assert (only["deliveries"], only["mean_days"], only["own_delay_days"], only["standard_error"]) == (1, 2.0, 0.0, 0.0)


def test_job_covers_every_carrier(spark, small_dir):
    found = jobs.carrier_effects(spark, small_dir).collect()
    known = jobs.delivery_times(spark, small_dir).where("distance_miles is not null")
    assert {r["carrier"]: r["deliveries"] for r in found} == {r["carrier"]: r["count"] for r in known.groupBy("carrier").count().collect()}
