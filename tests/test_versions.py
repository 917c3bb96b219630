"""Current versions of large inputs: dealt to as many tasks as they need."""

import datetime as dt

from shiplens.operators import versions
from tests.builders import order_line, order_lines


def test_tasks_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(versions, "LINES_PER_TASK", 10)
    late = dt.datetime(2023, 5, 1)
    lines = order_lines(spark, [order_line(i) for i in range(200)] + [order_line(i, units=9, ingested_at=late) for i in range(0, 200, 2)])
    current = versions.current_versions(lines)
    assert current.rdd.getNumPartitions() == 30
    assert sorted((r.row_id, r.units) for r in current.collect()) == [(i, 2 if i % 2 else 9) for i in range(200)]


def test_lines_are_dealt_before_they_are_sorted(spark):
    plan = versions.current_versions(order_lines(spark, [order_line(1), order_line(2)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(row_id") == 1
    assert "Sort" not in plan.split("Exchange hashpartitioning(row_id")[1]
