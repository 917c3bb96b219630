"""Physical plans: one order-level shuffle, broadcast lookups, pushed filters, no Python."""

import contextlib
import io
import re

from shiplens.operators import prepare, routes, scenarios
from shiplens.plans import jobs
from shiplens.sources.tables import load_network, read_order_lines


def _formatted(df):
    df.sparkSession.catalog.clearCache()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_preparation_shuffles_orders_once_and_broadcasts_lookups(spark, small_dir):
    network = load_network(spark, small_dir)
    processed = prepare.prepare_orders(read_order_lines(spark, small_dir), network)
    plan = _formatted(processed)
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("row_id")
    assert plan.count("BroadcastHashJoin") >= 4
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_and_scenarios_aggregate_before_the_shuffle(spark, small_dir):
    network = load_network(spark, small_dir)
    processed = prepare.prepare_orders(read_order_lines(spark, small_dir), network)
    for df in (routes.route_summary(processed), scenarios.compare_factories(processed, network)):
        plan = _formatted(df)
        assert "HashAggregate" in plan
        assert "EvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_scenario_jobs_scan_order_lines_once(spark, small_dir, monkeypatch):
    saved = []
    real = jobs.materialize

    def noted(session, df, name="materialized"):
        saved.append(_formatted(df))
        return real(session, df, name)

    monkeypatch.setattr(jobs, "materialize", noted)
    for job in (jobs.compare_factories, jobs.recommendations, jobs.confidence_vs_volume, jobs.factory_load_shift):
        saved.clear()
        plans = [_formatted(job(spark, small_dir)), *saved]
        assert sum(len(re.findall(r"Location: .*order_lines\.parquet", plan)) for plan in plans) == 1
        assert sum(len(re.findall(r"Arguments: hashpartitioning\(row_id", plan)) for plan in plans) == 1


def test_quality_audit_counts_loads_without_gathering_them(spark, small_dir):
    plan = _formatted(jobs.order_quality_audit(spark, small_dir))
    assert "collect_set" not in plan and "collect_list" not in plan and "SortAggregate" not in plan
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert [len(re.findall(r"#\d+", keys)) for keys in exchanges] == [2, 1]


def test_sample_is_merged_by_several_tasks_before_the_last(spark, small_dir):
    plan = _formatted(jobs.sample_orders(spark, small_dir))
    assert re.search(r"hashpartitioning\(_merge", plan) and plan.count("WindowGroupLimit") >= 2
