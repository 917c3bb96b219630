"""Hand-computed cases for distances, labels, rankings and edge cases."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiplens import schemas
from shiplens.functions.geo import haversine_miles
from shiplens.operators import network as net_ops
from shiplens.operators import prepare, routes, scenarios
from shiplens.plans import jobs
from shiplens.sources.tables import DuplicateKeyError, network_from_frames
from tests.builders import order_line, order_lines, processed_rows, small_network


def test_haversine_cases(spark):
    cases = [
        (0.0, 0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 1.0, 69.094094),
        (0.0, 179.5, 0.0, -179.5, 69.094094),
        (0.0, 0.0, 90.0, 0.0, 6218.468499),
        (0.0, 0.0, 0.0, 180.0, 12436.936997),
        (None, 0.0, 0.0, 0.0, None),
    ]
    df = spark.createDataFrame(
        [c[:4] for c in cases], "lat1 double, lon1 double, lat2 double, lon2 double"
    )
    got = [
        r[0]
        for r in df.select(
            haversine_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
        ).collect()
    ]
    for (*_, want), value in zip(cases, got):
        if want is None:
            assert value is None
        else:
            assert value == pytest.approx(want, abs=1e-6)


def test_distance_is_symmetric_and_non_negative(spark):
    network = small_network(spark)
    m = net_ops.distance_matrix(network).collect()
    for r in m:
        assert r.distance_miles is None or r.distance_miles >= 0
    pts = spark.createDataFrame(
        [(10.0, 20.0, -30.0, 140.0), (-45.0, -170.0, 60.0, 10.0)], "a double, b double, c double, d double"
    )
    fwd = pts.select(haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()
    back = pts.select(haversine_miles(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).collect()
    for x, y in zip(fwd, back):
        assert x[0] == pytest.approx(y[0], rel=1e-12)


def test_preparation_quarantines_unmatched_and_keeps_latest(spark, tmp_path):
    network = small_network(spark)
    lines = order_lines(
        spark,
        [
            order_line(1),
            order_line(1),  # identical repeat
            order_line(2, units=5),
            order_line(2, units=7, ingested_at=order_line(0)["ingested_at"].replace(day=20)),  # correction
            order_line(3, state_province="alpha"),  # wrong case: quarantined
            order_line(4, ship_mode=None),
            order_line(5, state_province="Gamma"),  # destination without coordinates
            order_line(6, sales=0.0),
        ],
    )
    annotated = prepare.annotate_orders(lines, network)
    processed = {r.row_id: r for r in prepare.processed_from_annotated(annotated).collect()}
    quarantined = {r.row_id: r.unmatched_keys for r in prepare.quarantine_from_annotated(annotated).collect()}
    assert sorted(processed) == [1, 2, 5, 6]
    assert quarantined == {3: "state_province", 4: "ship_mode"}
    path = str(tmp_path / "prepared")
    prepare.write_prepared(annotated, path)
    assert sorted(r.row_id for r in prepare.read_processed(spark, path).collect()) == [1, 2, 5, 6]
    assert {r.row_id: r.unmatched_keys for r in prepare.read_quarantine(spark, path).collect()} == quarantined
    assert processed[2].units == 7
    assert processed[5].distance_miles is None and processed[5].lead_time_days is None
    assert processed[6].profit_margin_pct is None
    assert processed[1].distance_miles == pytest.approx(0.0)
    assert processed[1].lead_time_days >= 0.1


def test_strict_lookups_fail_and_name_the_key(spark):
    network = small_network(spark)
    lines = order_lines(spark, [order_line(1), order_line(2, state_province="Nowhere")])
    with pytest.raises(Exception, match="Nowhere"):
        net_ops.geocode_destinations(lines, network).collect()
    bad_products = network.products.unionByName(
        spark.createDataFrame([("P3", "Mint", "Other", "Ghost Plant", 1.0, 0.5)], schemas.PRODUCTS)
    )
    net2 = network_from_frames(network.destinations, network.factories, bad_products, network.ship_modes)
    with pytest.raises(Exception, match="Ghost Plant"):
        net_ops.locate_factories(net2).collect()


def test_duplicate_dimension_key_is_rejected(spark):
    with pytest.raises(DuplicateKeyError):
        small_network(spark, extra_destinations=[("Alpha", "Testland", "North", 1.0, 1.0)])
    lax = small_network(spark, strict=False, extra_destinations=[("Alpha", "Testland", "North", 1.0, 1.0)])
    problems = {(r.table_name, r.key_value, r.problem): r.rows for r in net_ops.network_validation(lax).collect()}
    assert problems[("destinations", "Alpha", "duplicate key")] == 2
    assert problems[("destinations", "Gamma", "missing coordinate")] == 1


def _orders(spark):
    return processed_rows(
        spark,
        [
            dict(row_id=1, region="North", ship_mode="Same Day", lead_time_days=1.0, units=2, product_name="Bar",
                 current_factory="F", state_province="Alpha", division="Chocolate", sales=10.0),
            dict(row_id=2, region="North", ship_mode="Same Day", lead_time_days=3.0, units=None, product_name="Bar",
                 current_factory="F", state_province="Alpha", division="Chocolate", sales=10.0),
            dict(row_id=3, region=None, ship_mode="Same Day", lead_time_days=2.0, units=1, product_name="Bar",
                 current_factory="F", state_province="Beta", division=None, sales=5.0),
            dict(row_id=4, region="South", ship_mode="Standard Class", lead_time_days=4.0, units=3,
                 product_name="Gum", current_factory="G", state_province="Beta", division="Gum", sales=0.0),
        ],
    )


def test_cluster_labels_and_reports(spark):
    clustered = spark.createDataFrame(
        [
            ("F", "R0", "M", 7.0, 100.0, 40.0, 10, 10, 0),
            ("F", "R1", "M", 5.0, 100.0, 60.0, 10, 10, 1),
            ("F", "R2", "M", 2.0, 100.0, 40.0, 10, 10, 2),
            ("F", "R3", "M", 2.0, 100.0, 60.0, 1000, 10, 3),
            ("F", "R4", "M", 4.0, 100.0, 50.0, 10, 10, 4),
        ],
        "current_factory string, region string, ship_mode string, avg_lead_time double, avg_distance double, "
        "avg_profit_margin double, order_volume bigint, total_units bigint, cluster int",
    )
    labelled = {r.cluster: r.cluster_label for r in routes.label_clusters(clustered).collect()}
    assert labelled == {
        0: routes.SLOW_AND_LOW_MARGIN,
        1: routes.SLOW,
        2: routes.LOW_MARGIN,
        3: routes.HEALTHY,
        4: routes.HEALTHY,
    }
    with_labels = routes.label_clusters(clustered)
    slow = [r.cluster for r in routes.slow_routes(with_labels).orderBy("slow_rank").collect()]
    assert slow == [0, 1]
    counts = routes.cluster_label_counts(with_labels).orderBy("label_rank").collect()
    assert counts[0].cluster_label == routes.HEALTHY and counts[0].routes == 2
    assert sum(r.routes for r in counts) == 5


def test_standardize_constant_feature_is_zero(spark):
    rts = spark.createDataFrame(
        [("F", "R", m, float(i), 5.0, float(i * 2), i) for i, m in enumerate("abcd")],
        "current_factory string, region string, ship_mode string, avg_lead_time double, avg_distance double, "
        "avg_profit_margin double, order_volume bigint",
    )
    z = routes.standardize_routes(rts).collect()
    assert all(r.z_distance == 0.0 for r in z)
    assert sum(r.z_lead_time for r in z) == pytest.approx(0.0, abs=1e-12)
    assert sum(r.z_lead_time**2 for r in z) / 4 == pytest.approx(1.0)


def test_clustering_rejects_too_few_routes_and_recovers_groups(spark):
    cols = (
        "current_factory string, region string, ship_mode string, avg_lead_time double, avg_distance double, "
        "avg_profit_margin double, order_volume bigint, total_units bigint"
    )
    few = spark.createDataFrame([("F", "R", m, 1.0 * i, 1.0, 1.0, 1, 1) for i, m in enumerate("abc")], cols)
    with pytest.raises(routes.ClusteringError):
        routes.cluster_routes(few)
    centres = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0), (10.0, 10.0)]
    rows = []
    for g, (x, y) in enumerate(centres):
        for j in range(5):
            rows.append(("F", f"R{g}", f"m{j}", x + 0.01 * j, y - 0.01 * j, 50.0 + g, 100, 1))
    out = routes.cluster_routes(spark.createDataFrame(rows, cols)).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.region, set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 4
    lead_by_cluster = {}
    for r in out:
        lead_by_cluster.setdefault(r.cluster, []).append(r.avg_lead_time)
    means = [sum(v) / len(v) for _, v in sorted(lead_by_cluster.items())]
    assert means == sorted(means)


def _trade_off_comparison(spark):
    # product: (current factory, orders, {factory: (lead, profit)})
    cases = {
        "clear": ("A", 900, {"A": (5, 100), "B": (4, 120), "C": (6, 90)}),
        "settled": ("A", 100, {"A": (3, 100), "B": (4, 90), "C": (5, 80)}),
        "conflict": ("A", 25, {"A": (5, 100), "B": (3, 80), "C": (4, 96)}),
        "tied": ("C", 300, {"A": (4, 100), "B": (4, 100), "C": (4, 100)}),
    }
    rows = []
    for product, (current, orders, cells) in cases.items():
        for factory, (lead, profit) in cells.items():
            rows.append((product, factory, factory == current, float(lead), 0.0, float(profit), 0.0, orders, 200.0))
    compared = spark.createDataFrame(
        rows,
        "product_name string, factory string, is_current boolean, avg_predicted_lead_time double, "
        "avg_distance_miles double, total_adjusted_profit double, avg_profit_margin_pct double, "
        "order_volume bigint, total_sales double",
    )
    return scenarios.with_changes(compared)


@pytest.mark.parametrize(
    "priority,expected",
    [
        (0.0, {"clear": ("B", "Reassign", -20, 10, 0.9, "Low Risk"), "conflict": ("A", "Keep", 0, 0, 0.2, "N/A (Current)")}),
        (0.5, {"conflict": ("C", "Reassign", -20, -2, 0.2, "Caution"), "settled": ("A", "Keep", 0, 0, 0.5, "N/A (Current)")}),
        (1.0, {"conflict": ("B", "Reassign", -40, -10, 0.2, "High Risk"), "tied": ("C", "Keep", 0, 0, 0.75, "N/A (Current)")}),
    ],
)
def test_trade_off_recommendations(spark, priority, expected):
    recs = {r.product_name: r for r in scenarios.recommendations(_trade_off_comparison(spark), priority).collect()}
    assert len(recs) == 4
    for product, (winner, action, lead, profit, conf, risk) in expected.items():
        r = recs[product]
        assert (r.recommended_factory, r.action, r.risk_flag) == (winner, action, risk)
        assert r.lead_time_change_pct == pytest.approx(lead)
        assert r.profit_change_pct == pytest.approx(profit)
        assert r.confidence_score == pytest.approx(conf)


def test_known_destinations_are_located_and_a_null_one_fails(spark):
    network = small_network(spark)
    lines = order_lines(spark, [order_line(1), order_line(2, state_province="Gamma")])
    got = {r.row_id: (r.lat, r.lon) for r in net_ops.geocode_destinations(lines, network).collect()}
    assert got == {1: (40.0, -100.0), 2: (None, None)}
    with pytest.raises(Exception, match="unknown destination"):
        net_ops.geocode_destinations(order_lines(spark, [order_line(3, state_province=None)]), network).collect()


def test_an_empty_plan_changes_nothing(spark, odd_dir):
    rows = jobs.reassignment_plan_impact(spark, odd_dir, plan={}).collect()
    assert sum(r.orders for r in rows) == jobs.filter_orders(spark, odd_dir).count() + sum(r.orders for r in rows if r.region is None)
    assert all((r.moved_orders, r.lead_time_before, r.distance_before, r.profit_before) == (0, r.lead_time_after, r.distance_after, r.profit_after) for r in rows)
