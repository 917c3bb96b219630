"""Route clusters against plain k-means++ starts, and their labels from year to year."""

import numpy as np

from shiplens.operators import routes
from shiplens.plans import jobs


def spread(z, labels):
    """Within-cluster sum of squares."""
    return sum(((z[labels == c] - z[labels == c].mean(0)) ** 2).sum() for c in np.unique(labels))


def best_spread(z, k=4, starts=10):
    found = []
    for seed in range(starts):
        rng = np.random.default_rng(seed)
        centres = z[[rng.integers(len(z))]]
        while len(centres) < k:
            gap = ((z[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, z[rng.choice(len(z), p=gap / gap.sum())]])
        for _ in range(200):
            labels = ((z[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([z[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(k)])
        found.append(spread(z, labels))
    return min(found)


def check_clusters(rows):
    """Four clusters by mean lead time, each route nearest its own mean, and near the best spread."""
    x = rows[routes.FEATURES].to_numpy(float)
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    labels = rows.cluster.to_numpy(int)
    means = np.array([z[labels == c].mean(0) for c in range(4)])
    gap = ((z[:, None] - means) ** 2).sum(2)
    assert np.all(gap[np.arange(len(z)), labels] <= gap.min(1) + 1e-9)
    assert spread(z, labels) <= 1.05 * best_spread(z)
    lead = rows.groupby("cluster").avg_lead_time.mean()
    assert list(lead.index) == [0, 1, 2, 3] and lead.is_monotonic_increasing


def test_yearly_labels_and_the_year_before(spark, odd_dir):
    rows = jobs.route_label_drift(spark, odd_dir).toPandas()
    label = {(r.year, r.current_factory, r.region, r.ship_mode): r.cluster_label for r in rows.itertuples()}
    assert len(label) == len(rows)
    for r in rows.itertuples():
        before = label.get((r.year - 1, r.current_factory, r.region, r.ship_mode))
        assert (r.previous_label or None) == before
        assert r.turned_slow == ("Slow" in (r.cluster_label or "") and before is not None and "Slow" not in before)
    for _, year in rows.groupby("year"):
        complete = year.dropna(subset=routes.FEATURES)
        assert complete.cluster.notna().all() and year[year[routes.FEATURES].isna().any(axis=1)].cluster.isna().all()
        check_clusters(complete)


def test_incomplete_routes_and_small_years_have_no_cluster(spark):
    # Made-up routes: 2021 has too few, 2022 has four and one without a margin.
    rows = [(2021, "A", "R", m, 1.0, 2.0, 3.0, 4, 4) for m in "xyz"]
    rows += [(2022, "A", "R", m, float(i), i * 10.0, 5.0 - i, 4 + i, 4) for i, m in enumerate("wxyz")]
    rows += [(2022, "A", "R", "v", 1.0, 2.0, None, 4, 4)]
    yearly = spark.createDataFrame(rows, "year int, current_factory string, region string, ship_mode string, avg_lead_time double, avg_distance double, avg_profit_margin double, order_volume long, total_units long")
    got = {(r.year, r.ship_mode): r for r in routes.label_drift(routes.cluster_yearly_routes(yearly)).collect()}
    assert len(got) == 8
    assert all(got[2021, m].cluster is None for m in "xyz") and got[2022, "v"].cluster_label is None
    assert [got[2022, m].cluster for m in "wxyz"] == [0, 1, 2, 3]
    assert not any(r.turned_slow for r in got.values())
