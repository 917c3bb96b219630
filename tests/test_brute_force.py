"""Queries without reference SQL, checked against brute-force computations in pandas."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from shiplens.operators import prepare, routes
from shiplens.plans.workspace import materialize
from shiplens.sources.tables import load_network, read_order_lines


@pytest.fixture(scope="module")
def processed(spark, small_dir):
    network = load_network(spark, small_dir)
    return network, prepare.prepare_orders(read_order_lines(spark, small_dir), network)


def test_cluster_labels_follow_the_rule_on_real_routes(spark, processed):
    _, orders = processed
    rts = materialize(spark, routes.route_summary(orders), "test_routes")
    clustered = routes.cluster_routes(rts).toPandas()
    base_lead = clustered.avg_lead_time.mean()
    base_margin = clustered.avg_profit_margin.mean()
    means = clustered.groupby("cluster")[["avg_lead_time", "avg_profit_margin"]].mean()
    for cluster, m in means.iterrows():
        slow, low = m.avg_lead_time > base_lead, m.avg_profit_margin < base_margin
        want = (
            routes.SLOW_AND_LOW_MARGIN if slow and low else routes.SLOW if slow else routes.LOW_MARGIN if low
            else routes.HEALTHY
        )
        assert set(clustered[clustered.cluster == cluster].cluster_label) == {want}
    assert sorted(clustered.cluster.unique()) == [0, 1, 2, 3]
    assert list(means.avg_lead_time) == sorted(means.avg_lead_time)
    profile = routes.cluster_profile(spark.createDataFrame(clustered)).toPandas().set_index("cluster")
    expected = clustered.groupby("cluster").avg_distance.mean()
    for cluster, value in expected.items():
        assert profile.loc[cluster].avg_distance == pytest.approx(np.rint(value * 100) / 100)
        assert profile.loc[cluster].routes == int((clustered.cluster == cluster).sum())
