"""Shipping routes: summary, standardisation, k-means clusters and labels.

A route is a (current factory, region, ship mode) triple. The route table has
one row per observed triple, so it is bounded by the size of the network
(factories x regions x modes) however many orders there are; only the first
aggregation touches order-level data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.functions.numeric import round_half_even
from shiplens.operators.frames import union_all, with_scalars
from shiplens.operators.prepare import PROCESSED_ORDERS_CTE
from shiplens.schemas import ROUTE_KEYS

FEATURES = ["avg_lead_time", "avg_distance", "avg_profit_margin", "order_volume"]
Z_COLUMNS = ["z_lead_time", "z_distance", "z_profit_margin", "z_order_volume"]

#: Columns of the processed orders that a route summary reads.
SUMMARISED = (*ROUTE_KEYS, "lead_time_days", "distance_miles", "profit_margin_pct", "units")

# Cluster labels, from the comparison of a cluster's mean lead time and
# margin with the all-route baseline (slower and lower margin, slower only,
# lower margin only, neither).
SLOW_AND_LOW_MARGIN = "Consistently Slow & Low-Margin (High Risk)"
SLOW = "Consistently Slow (Watch List)"
LOW_MARGIN = "Low-Margin but On-Time"
HEALTHY = "Healthy Route"


class ClusteringError(ValueError):
    """The route table cannot be clustered (too few routes or a null feature)."""


def route_summary(processed: DataFrame, *periods: Column) -> DataFrame:
    """Per route: mean lead time, distance and margin, order count and units.

    Rows with a null key are left out. The margin is a mean of row margins,
    not a ratio of sums. Units sum to 0 when all are null. With ``periods``,
    such as the order year, each route has one row per period.
    """
    keys_present = F.col("current_factory").isNotNull() & F.col("region").isNotNull() & F.col("ship_mode").isNotNull()
    return (
        processed.where(keys_present)
        .groupBy(*periods, *ROUTE_KEYS)
        .agg(
            F.avg("lead_time_days").alias("avg_lead_time"),
            F.avg("distance_miles").alias("avg_distance"),
            F.avg("profit_margin_pct").alias("avg_profit_margin"),
            F.count(F.lit(1)).alias("order_volume"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_units"),
        )
    )


def lead_time_by_route_month(processed: DataFrame) -> DataFrame:
    """Monthly mean lead time and order count per route, by order month.

    A single partial aggregate; the result grows with routes x months only.
    """
    keys_present = F.col("current_factory").isNotNull() & F.col("region").isNotNull() & F.col("ship_mode").isNotNull()
    return (
        processed.where(keys_present)
        .groupBy(*ROUTE_KEYS, F.trunc("order_date", "month").alias("order_month"))
        .agg(F.avg("lead_time_days").alias("avg_lead_time"), F.count(F.lit(1)).alias("orders"))
    )


def route_baseline(routes: DataFrame) -> DataFrame:
    """Mean lead time and margin over routes, each route weighted equally."""
    return routes.agg(
        F.avg("avg_lead_time").alias("baseline_lead_time"),
        F.avg("avg_profit_margin").alias("baseline_profit_margin"),
    )


def standardize_routes(routes: DataFrame) -> DataFrame:
    """Population z-scores of the four clustering features; 0 for a constant feature."""
    stats = routes.agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in FEATURES],
    )
    z = [
        F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}"))
        .otherwise(F.when(F.col(c).isNotNull(), F.lit(0.0)))
        .alias(zc)
        for c, zc in zip(FEATURES, Z_COLUMNS)
    ]
    return with_scalars(routes, stats).select(*ROUTE_KEYS, *z)


def _check_clusterable(scaled: DataFrame, k: int) -> None:
    row = scaled.agg(
        F.count(F.lit(1)).alias("routes"),
        F.count(F.when(F.greatest(*[F.col(c).isNull() for c in Z_COLUMNS]), 1)).alias("null_rows"),
    ).first()
    if row["routes"] < k:
        raise ClusteringError(f"need at least k={k} routes to form {k} clusters, got {row['routes']}")
    if row["null_rows"]:
        raise ClusteringError(f"{row['null_rows']} route(s) have a null clustering feature")


def assign_clusters(
    scaled: DataFrame, routes: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10, max_iter: int = 1000
) -> DataFrame:
    """Unweighted Euclidean k-means on the z-scores, best of ``restarts`` seeds.

    Each start runs Lloyd iterations to a fixed point (tolerance 0), so every
    route ends nearest to its own cluster's mean. Starts that leave a cluster
    empty are discarded; the start with the lowest within-cluster sum of
    squares wins. Clusters are renumbered 0..k-1 by ascending mean
    ``avg_lead_time`` of their routes, which makes ids independent of the seed.

    ``scaled`` and ``routes`` are bounded by the network size; ``scaled`` is
    kept in memory meanwhile, so the restarts do not recompute it.
    """
    _check_clusterable(scaled, k)
    data = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(scaled).persist()

    def start(i: int):
        model = KMeans(
            k=k, seed=seed + i, maxIter=max_iter, tol=0.0, initMode="k-means||", featuresCol="features"
        ).fit(data)
        sizes = model.summary.clusterSizes
        if len(sizes) < k or min(sizes) == 0:
            return None
        return (model.summary.trainingCost, i, model)

    # The starts are independent Spark jobs over the same small table, so the
    # driver submits them concurrently; the lowest cost (then lowest seed) wins.
    try:
        with ThreadPoolExecutor(max_workers=min(restarts, 8)) as pool:
            results = [r for r in pool.map(start, range(restarts)) if r is not None]
    finally:
        data.unpersist()
    best = min(results, key=lambda r: (r[0], r[1])) if results else None
    if best is None:
        raise ClusteringError(f"no start produced {k} non-empty clusters")
    assigned = best[2].transform(data).select(*ROUTE_KEYS, F.col("prediction").alias("_raw_cluster"))
    lead = routes.select(*ROUTE_KEYS, "avg_lead_time")
    with_lead = assigned.join(lead, ROUTE_KEYS, "inner")
    means = with_lead.groupBy("_raw_cluster").agg(F.avg("avg_lead_time").alias("_m"))
    renumber = means.withColumn(
        "cluster", (F.row_number().over(Window.orderBy(F.col("_m").asc(), F.col("_raw_cluster").asc())) - 1).cast("int")
    ).select("_raw_cluster", "cluster")
    return assigned.join(F.broadcast(renumber), "_raw_cluster", "inner").select(*ROUTE_KEYS, "cluster")


def label_expr(lead, margin, base_lead, base_margin):
    slow = lead > base_lead
    low = margin < base_margin
    return (
        F.when(slow & low, F.lit(SLOW_AND_LOW_MARGIN))
        .when(slow, F.lit(SLOW))
        .when(low, F.lit(LOW_MARGIN))
        .otherwise(F.lit(HEALTHY))
    )


def label_clusters(clustered: DataFrame) -> DataFrame:
    """Label each cluster against the all-route baseline and copy it to its routes.

    ``clustered`` is the route summary with a ``cluster`` column. Cluster
    means and the baseline are unweighted means over routes; comparisons
    are strict, so a cluster exactly on the baseline is healthy.
    """
    base = route_baseline(clustered)
    per_cluster = clustered.groupBy("cluster").agg(
        F.avg("avg_lead_time").alias("_c_lead"), F.avg("avg_profit_margin").alias("_c_margin")
    )
    labels = with_scalars(per_cluster, base).select(
        "cluster",
        label_expr(
            F.col("_c_lead"), F.col("_c_margin"), F.col("baseline_lead_time"), F.col("baseline_profit_margin")
        ).alias("cluster_label"),
    )
    return clustered.join(F.broadcast(labels), "cluster", "inner")


ROUTE_COLUMNS = [
    "current_factory",
    "region",
    "ship_mode",
    "avg_lead_time",
    "avg_distance",
    "avg_profit_margin",
    "order_volume",
    "total_units",
    "cluster",
    "cluster_label",
]


def cluster_routes(routes: DataFrame, k: int = 4, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Labelled routes: route summary plus cluster id and cluster label.

    ``routes`` should already be materialised (checkpointed or read from a
    written table): k-means runs several jobs over it.
    """
    scaled = standardize_routes(routes)
    clusters = assign_clusters(scaled, routes, k=k, seed=seed, restarts=restarts)
    clustered = routes.join(clusters, ROUTE_KEYS, "inner")
    return label_clusters(clustered).select(*ROUTE_COLUMNS)


def cluster_yearly_routes(yearly: DataFrame, k: int = 4) -> DataFrame:
    """Each year's routes, clustered and labelled against that year's baseline.

    ``yearly`` is a saved route summary by ``year``. Routes with a null feature
    take no part and get no cluster, nor does any route of a year with fewer
    than ``k`` distinct routes. The years are clustered at the same time.
    """
    complete = yearly.dropna(subset=FEATURES)
    distinct = complete.select("year", *FEATURES).distinct().groupBy("year").count()
    years = [r["year"] for r in distinct.where(F.col("count") >= k).collect()]
    if not years:
        return yearly.withColumns({"cluster": F.lit(None).cast("int"), "cluster_label": F.lit(None).cast("string")})

    def one_year(year: int) -> DataFrame:
        clustered = cluster_routes(complete.where(F.col("year") == year).drop("year"), k=k)
        return clustered.select(F.lit(year).alias("year"), *ROUTE_KEYS, "cluster", "cluster_label")

    with ThreadPoolExecutor(max_workers=4) as pool:
        labelled = union_all(list(pool.map(one_year, years)))
    return yearly.join(labelled, ["year", *ROUTE_KEYS], "left")


def label_drift(labelled: DataFrame) -> DataFrame:
    """Each route's label beside the one it had the year before, marking routes that turned slow."""
    by_year = Window.partitionBy(*ROUTE_KEYS).orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("cluster_label").over(by_year))
    slow, was_slow = F.col("cluster_label").contains("Slow"), F.col("previous_label").contains("Slow")
    return labelled.withColumn("previous_label", previous).select(
        "year", *ROUTE_KEYS, *FEATURES, "cluster", "cluster_label", "previous_label",
        F.coalesce(slow & ~was_slow, F.lit(False)).alias("turned_slow"),
    )


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster: unweighted means of the unscaled features (2 places) and route count."""
    return clustered.groupBy("cluster").agg(
        *[round_half_even(F.avg(c).cast("double")).alias(c) for c in FEATURES],
        F.count(F.lit(1)).alias("routes"),
    )


def cluster_label_counts(clustered: DataFrame) -> DataFrame:
    """Routes per label, most frequent first (ties by label)."""
    counts = clustered.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("routes"))
    order = Window.orderBy(F.col("routes").desc(), F.col("cluster_label").asc())
    return counts.withColumn("label_rank", F.row_number().over(order))


def slow_routes(clustered: DataFrame) -> DataFrame:
    """Routes labelled slow or risky, slowest first."""
    order = Window.orderBy(
        F.col("avg_lead_time").desc(), F.col("current_factory"), F.col("region"), F.col("ship_mode")
    )
    return (
        clustered.where(F.col("cluster_label").rlike("Slow|Risk"))
        .select(
            *ROUTE_KEYS, "avg_lead_time", "avg_profit_margin", "order_volume", "cluster", "cluster_label"
        )
        .withColumn("slow_rank", F.row_number().over(order))
    )


# Reference SQL (DuckDB) for the route queries that have one exact answer.

ROUTES_CTE = (
    PROCESSED_ORDERS_CTE
    + """, routes AS (
  SELECT current_factory, region, ship_mode, avg(lead_time_days) AS avg_lead_time,
         avg(distance_miles) AS avg_distance, avg(profit_margin_pct) AS avg_profit_margin,
         count(*) AS order_volume, CAST(coalesce(sum(units), 0) AS BIGINT) AS total_units
  FROM processed
  WHERE current_factory IS NOT NULL AND region IS NOT NULL AND ship_mode IS NOT NULL
  GROUP BY current_factory, region, ship_mode
)
"""
)

ROUTE_SUMMARY_SQL = ROUTES_CTE + "SELECT * FROM routes"

ROUTE_BASELINE_SQL = (
    ROUTES_CTE
    + "SELECT avg(avg_lead_time) AS baseline_lead_time, avg(avg_profit_margin) AS baseline_profit_margin FROM routes"
)

STANDARDIZE_ROUTES_SQL = (
    ROUTES_CTE
    + """, s AS (
  SELECT avg(avg_lead_time) AS m1, stddev_pop(avg_lead_time) AS s1, avg(avg_distance) AS m2,
         stddev_pop(avg_distance) AS s2, avg(avg_profit_margin) AS m3, stddev_pop(avg_profit_margin) AS s3,
         avg(order_volume) AS m4, stddev_pop(order_volume) AS s4
  FROM routes
)
SELECT current_factory, region, ship_mode,
       CASE WHEN s1 > 0 THEN (avg_lead_time - m1) / s1 ELSE 0 END AS z_lead_time,
       CASE WHEN s2 > 0 THEN (avg_distance - m2) / s2 ELSE 0 END AS z_distance,
       CASE WHEN s3 > 0 THEN (avg_profit_margin - m3) / s3 ELSE 0 END AS z_profit_margin,
       CASE WHEN s4 > 0 THEN (order_volume - m4) / s4 ELSE 0 END AS z_order_volume
FROM routes, s"""
)

LEAD_TIME_BY_ROUTE_MONTH_SQL = (
    PROCESSED_ORDERS_CTE
    + """SELECT current_factory, region, ship_mode, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       avg(lead_time_days) AS avg_lead_time, count(*) AS orders
FROM processed
WHERE current_factory IS NOT NULL AND region IS NOT NULL AND ship_mode IS NOT NULL
GROUP BY ALL"""
)
