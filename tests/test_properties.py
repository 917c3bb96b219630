"""Properties: distance laws, partition independence, counts that add up."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplens.functions.geo import haversine_miles
from shiplens.operators import prepare, routes, scenarios
from shiplens.sources.tables import load_network, read_order_lines
from tests.sql_compare import compare

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=20))
def test_haversine_is_symmetric_non_negative_and_bounded(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(
        haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("ab"),
        haversine_miles(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("ba"),
    ).collect()
    half_circumference = 3.141592653589793 * 3958.8
    for r in rows:
        assert 0 <= r.ab <= half_circumference + 1e-6
        assert abs(r.ab - r.ba) <= 1e-9 * max(1.0, r.ab)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    network = load_network(spark, odd_dir)
    lines = read_order_lines(spark, odd_dir)
    shuffled = lines.repartition(7, F.rand(seed=3))
    for build in (
        lambda ls: prepare.prepare_orders(ls, network),
        lambda ls: routes.route_summary(prepare.prepare_orders(ls, network)),
        lambda ls: scenarios.recommendations(scenarios.compare_factories(prepare.prepare_orders(ls, network), network)),
    ):
        a, b = build(lines), build(shuffled)
        assert compare([tuple(r) for r in a.collect()], a.columns, [tuple(r) for r in b.collect()], b.columns) == []


candidate = st.tuples(
    st.one_of(st.none(), st.floats(min_value=0.5, max_value=20, allow_nan=False)),
    st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False)),
)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.lists(candidate, min_size=1, max_size=5), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.25, 0.5, 1.0]),
)
def test_rankings_are_complete_and_decisions_consistent(spark, products, priority):
    rows = []
    for p, cands in enumerate(products):
        for f, (lead, profit) in enumerate(cands):
            rows.append((f"p{p}", f"f{f}", f == 0, lead, None, profit, None, 10 + p, 100.0))
    compared = spark.createDataFrame(
        rows,
        "product_name string, factory string, is_current boolean, avg_predicted_lead_time double, "
        "avg_distance_miles double, total_adjusted_profit double, avg_profit_margin_pct double, "
        "order_volume bigint, total_sales double",
    )
    ranking_df = scenarios.rank_factories(scenarios.with_changes(compared), priority)
    ranking = ranking_df.collect()
    by_product = {}
    for r in ranking:
        by_product.setdefault(r.product_name, []).append(r)
    for product, rs in by_product.items():
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
        assert sum(r.is_current for r in rs) == 1
        assert all(0.0 <= r.score <= 1.0 + 1e-12 for r in rs)
    recs = {r.product_name: r for r in scenarios.recommendations_from_ranking(ranking_df).collect()}
    assert set(recs) == set(by_product)
    for product, r in recs.items():
        best = [x for x in by_product[product] if x.rank == 1][0]
        assert r.recommended_factory == best.factory
        assert r.current_factory == "f0"
        if r.action == "Keep":
            assert best.is_current and r.lead_time_change_pct == 0 and r.risk_flag == "N/A (Current)"
        else:
            assert not best.is_current and r.risk_flag != "N/A (Current)"
