"""Shifts of delivery times against every possible segmentation, and stored lead-time summaries."""

import datetime
import itertools

import numpy as np

from shiplens.operators import lead_time_sketches, shifts
from shiplens.plans import jobs
from tests.builders import processed_rows

START = datetime.date(2023, 1, 1)


def test_segments_cost_least_of_all_segmentations():
    rng, split = np.random.default_rng(3), 0
    for _ in range(60):
        size = int(rng.integers(2, 11))
        day = np.sort(rng.choice(40, size, replace=False))
        n = rng.integers(1, 6, size).astype(float)
        total = n * (rng.normal(0, 0.3, size) + np.where(np.arange(size) < rng.integers(size), 0, 5))
        noise = np.mean(np.diff(total / n) ** 2 / (1 / n[1:] + 1 / n[:-1]))

        def cost(starts):
            error = 0.0
            for a, b in zip(starts, [*starts[1:], size]):
                if len(starts) > 1 and (day[b - 1] - day[a] + 1 < 5 or n[a:b].sum() < 4):
                    return np.inf
                level = total[a:b].sum() / n[a:b].sum()
                error += (n[a:b] * (total[a:b] / n[a:b] - level) ** 2).sum()
            return error + (len(starts) - 1) * 0.3 * np.log(size) * noise

        every = [[0, *rest] for k in range(size) for rest in itertools.combinations(range(1, size), k)]
        found = shifts.segment_starts(day, n, total, min_days=5, min_deliveries=4, penalty=0.3)
        assert np.isclose(cost(found), min(map(cost, every)))
        split += len(found) > 1
    assert split > 10


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "current_factory string, region string, ship_mode string, order_date date, distance_miles double, delivery_days double")


def test_planted_shift_is_dated_and_steady_routes_have_none(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(300):
        day = START + datetime.timedelta(days=i)
        for region in ("North", "South"):
            # From day 120 the North waits two days longer; the South's customers move away instead.
            miles = float(rng.uniform(100, 300) + (600 if region == "South" and i >= 200 else 0))
            late = 2.0 if region == "North" and i >= 120 else 0.0
            rows.append(("A", region, "Standard Class", day, miles, 1 + miles / 100 + late + float(rng.normal(0, 0.3))))
    rows += [("A", None, "Standard Class", START, 100.0, 90.0), ("B", "North", "Same Day", START, None, 1.0), ("B", "North", "Same Day", START, 5.0, 1.0)]
    found = shifts.route_change_points(shifts.route_day_totals(_deliveries(spark, rows))).collect()
    north = [r for r in found if r.region == "North"]
    assert [(r.current_factory, r.changed_on) for r in north] == [("A", START + datetime.timedelta(days=120))]
    assert abs(north[0].excess_days_after - north[0].excess_days_before - 2) < 0.5
    assert (north[0].deliveries_before, north[0].deliveries_after) == (120, 180)
    assert shifts.route_change_points(shifts.route_day_totals(_deliveries(spark, []))).count() == 0


def test_quantiles_from_summaries_are_near_those_of_the_orders(spark):
    rng = np.random.default_rng(1)
    rows = [dict(row_id=i, ship_mode="Same Day", order_date=datetime.date(2023, 1 + i % 3, 5), lead_time_days=float(v)) for i, v in enumerate(rng.lognormal(1, 1, 3000))]
    rows.append(dict(row_id=-1, ship_mode="Same Day", order_date=START))
    sketches = lead_time_sketches.monthly_sketches(processed_rows(spark, rows))
    got = {r.month.month: r for r in lead_time_sketches.trailing_quantiles(sketches, months=2).collect()}
    assert sorted(got) == [1, 2, 3]
    for month, row in got.items():
        values = [r["lead_time_days"] for r in rows[:-1] if month - 1 <= r["order_date"].month <= month]
        assert row.orders == len(values)
        for p in (50, 90, 99):
            exact = np.percentile(values, p, method="inverted_cdf")
            assert abs(row[f"p{p}"] / exact - 1) <= 0.01 + 1e-9


def test_saved_summaries_give_the_same_quantiles(spark, small_dir, tmp_path):
    path = str(tmp_path / "sketches")
    lead_time_sketches.monthly_sketches(jobs.prepare_orders(spark, small_dir)).write.parquet(path)
    first, again = (sorted(map(str, jobs.lead_time_sketches(spark, folder, sketch_dir=saved).collect())) for folder, saved in ((small_dir, None), ("unused", path)))
    assert first == again
