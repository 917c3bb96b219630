"""Certainty of recommendations against resampling with replacement, row by row."""

import numpy as np

from shiplens.operators import network as net_ops
from shiplens.operators import scenarios
from shiplens.plans import jobs
from shiplens.sources.tables import load_network


def test_certainty_is_near_that_of_exact_resampling(spark, small_dir):
    got = {r.product_name: r for r in jobs.recommendation_certainty(spark, small_dir).collect()}
    network = load_network(spark, small_dir)
    orders = jobs.prepare_orders(spark, small_dir)
    recs = {r.product_name: r for r in scenarios.recommendations(scenarios.compare_factories(orders, network)).collect()}
    assert {p: tuple(r)[1:4] for p, r in got.items()} == {p: (r.current_factory, r.recommended_factory, r.action) for p, r in recs.items()}
    miles = {(r.factory, r.state_province): r.distance_miles for r in net_ops.distance_matrix(network).collect()}
    lines = {r.ship_mode: (r.intercept, r.slope) for r in scenarios.mode_lead_lines(scenarios.order_profile(orders)).collect()}
    factories = sorted({f for f, _ in miles})
    rows = {}
    for r in orders.select("product_name", "state_province", "ship_mode", "gross_profit", "units").collect():
        rows.setdefault(r.product_name, []).append(r)
    rng, uncertain = np.random.default_rng(0), 0
    for product, found in rows.items():
        assert got[product].order_volume == len(found)
        distance = np.array([[miles[f, r.state_province] or np.nan for f in factories] for r in found], dtype=float)
        a, b = np.array([lines[r.ship_mode] for r in found]).T
        lead = a[:, None] + b[:, None] * distance
        known = np.array([r.gross_profit is not None and r.units is not None for r in found])
        profit = np.array([r.gross_profit or 0 for r in found])[:, None] - 0.05 * distance * np.array([r.units or 0 for r in found])[:, None]
        profit[~known] = 0
        times = rng.multinomial(len(found), np.full(len(found), 1 / len(found)), 1000)
        there = ~np.isnan(distance[:, 0])
        lead, profit = times[:, there] @ lead[there] / np.maximum(times[:, there].sum(axis=1, keepdims=True), 1), times[:, there] @ profit[there]

        def scaled(x):
            spread = np.ptp(x, axis=1, keepdims=True)
            return (x - x.min(axis=1, keepdims=True)) / np.where(spread > 0, spread, 1)

        speed = np.where(np.ptp(lead, axis=1, keepdims=True) > 0, 1 - scaled(lead), 0)
        score = np.round((speed + scaled(profit)) / 2, 9) + 1e-10 * (np.array(factories) == recs[product].current_factory)
        p = np.mean(score.argmax(axis=1) == factories.index(recs[product].recommended_factory))
        assert abs(got[product].certainty - p) <= 0.03 + 0.3 * np.sqrt(p * (1 - p))
        assert len(found) > 1 or got[product].certainty == 1
        uncertain += 0.05 < p < 0.95
    assert uncertain > 3


def test_same_seed_same_certainty(spark, small_dir):
    first, again, other = (sorted((r.product_name, r.certainty) for r in jobs.recommendation_certainty(spark, small_dir, resamples=20, seed=s).collect()) for s in (1, 1, 2))
    assert first == again != other
