"""Steps over all orders that neither read them twice nor sort them to group them."""

from hashlib import md5

import pytest
from shiplens.operators import prepare, repairs, routes
from tests.builders import order_line, order_lines, processed_rows, small_network


class _Shifted:
    """A made-up model: the label plus a constant."""

    def __init__(self, by):
        self.by = by

    def transform(self, rows):
        return rows.withColumn("prediction", rows.label + self.by)


def test_related_keys_are_grouped_without_sorting(spark):
    places = [(1, "Alpha"), (1, "Alpha"), (2, "Alpha"), (2, "Beta"), (3, "Gamma")]
    orders = processed_rows(spark, [{"row_id": i, "customer_id": c, "state_province": s} for i, (c, s) in enumerate(places)])
    agreed = repairs._agreed(orders, "customer_id", "state_province", small_network(spark))
    assert "SortAggregate" not in agreed._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, agreed.collect())) == [(1, "Alpha"), (3, "Gamma")]


def test_processed_part_stores_no_columns_that_only_quarantined_lines_need(spark, tmp_path):
    lines = order_lines(spark, [order_line(1), order_line(2, state_province="Nowhere")])
    prepare.write_prepared(prepare.annotate_orders(lines, small_network(spark)), str(tmp_path / "orders"))
    stored = {r.row_id: r for r in spark.read.parquet(str(tmp_path / "orders")).collect()}
    assert stored[1].city is None and stored[1].ingested_at is None and stored[1].state_province is not None
    whole = {r.row_id: r for r in lines.collect()}
    kept = prepare.read_quarantine(spark, str(tmp_path / "orders")).drop("unmatched_keys").first()
    assert kept.asDict() == whole[2].asDict()


def test_cluster_restarts_do_not_compute_the_routes_again(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    keys = "current_factory string, region string, ship_mode string"
    rows = [("A", "R", str(i), *[float(i // 2 * 10 + i % 2)] * 4) for i in range(8)]
    scaled = spark.createDataFrame(rows, ", ".join([keys, *[f"{z} double" for z in routes.Z_COLUMNS]]))
    summary = scaled.withColumn("avg_lead_time", scaled.z_lead_time)
    clusters = routes.assign_clusters(scaled.mapInArrow(noted, scaled.schema), summary)
    assert read.value <= 3 * len(rows)
    assert {r.ship_mode: r.cluster for r in clusters.collect()} == {str(i): i // 2 for i in range(8)}
