"""One job per report or pipeline stage, each a function of (spark, data_dir).

``data_dir`` is the folder holding the input tables as ``<name>.parquet``
(order_lines, destinations, factories, products, ship_modes). Jobs that
produce files write them into a fresh run folder under the output root (see
:mod:`shiplens.plans.workspace`) and return the rows as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens import schemas
from shiplens.config import DEFAULT
from shiplens.functions.times import as_utc
from shiplens.models import features as feat
from shiplens.models import training
from shiplens.operators import baskets as basket_ops
from shiplens.operators import carrier_effects as carrier_ops
from shiplens.operators import deliveries as delivery_ops
from shiplens.operators import lead_time_sketches as sketches
from shiplens.operators import network as net_ops
from shiplens.operators import prepare as prep
from shiplens.operators import quality
from shiplens.operators import recommendation_reports as rec_reports
from shiplens.operators import repairs as repair_ops
from shiplens.operators import reports
from shiplens.operators import routes as route_ops
from shiplens.operators import certainty, hotspots, scenarios, shifts, shipping_costs
from shiplens.operators.frames import union_all
from shiplens.operators.versions import current_versions
from shiplens.plans.workspace import materialize, new_run_dir
from shiplens.sources import csv_io, model_store
from shiplens.sources.tables import Network, load_network, read_order_lines
from shiplens.streaming import ingest, upsert
from shiplens.streaming.state import OrderState


#: Values to keep; None keeps every value present, an empty list none.
Choice = list[str] | None


def _network(spark: SparkSession, data_dir: str, strict: bool = True) -> Network:
    return load_network(spark, data_dir, strict=strict)


def _processed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Network]:
    network = _network(spark, data_dir)
    return prep.prepare_orders(read_order_lines(spark, data_dir), network), network


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(read_order_lines(spark, data_dir))


# ----------------------------------------------------------------- network


def network_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factories and destinations as one set of map points."""
    return net_ops.network_points(_network(spark, data_dir, strict=False))


def network_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate or null keys, missing coordinates, products naming unknown factories."""
    return net_ops.network_validation(_network(spark, data_dir, strict=False))


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine miles from every factory to every destination."""
    return net_ops.distance_matrix(_network(spark, data_dir))


def locate_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's current factory with coordinates; fails on an unknown factory."""
    return net_ops.locate_factories(_network(spark, data_dir))


# ----------------------------------------------------------- order lines


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current version of every order line."""
    path = new_run_dir(spark, "current_order_lines")
    _current(spark, data_dir).write.parquet(path)
    return spark.read.schema(schemas.ORDER_LINES).parquet(path)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line key values that match no network key, with row counts."""
    return quality.unmatched_keys(_current(spark, data_dir), _network(spark, data_dir))


def order_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of defect in the raw order lines."""
    return quality.order_quality_audit(read_order_lines(spark, data_dir), _network(spark, data_dir))


def geocode_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination coordinates per current line; fails on an unknown destination."""
    return net_ops.geocode_destinations(_current(spark, data_dir), _network(spark, data_dir))


def assign_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current factory per current line by exact product name."""
    return net_ops.assign_factories(_current(spark, data_dir), _network(spark, data_dir))


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed orders and the quarantine in one pass; return the processed rows."""
    network = _network(spark, data_dir)
    annotated = prep.annotate_orders(read_order_lines(spark, data_dir), network)
    path = new_run_dir(spark, "processed_orders")
    prep.write_prepared(annotated, path)
    return prep.read_processed(spark, path)


def orders_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Processed orders as they were known at a past moment (ISO time), or in every version."""
    network = _network(spark, data_dir)
    return prep.order_history(read_order_lines(spark, data_dir), network, as_of)


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines that match no network key, with the names of the unmatched keys."""
    network = _network(spark, data_dir)
    return prep.quarantine_from_annotated(prep.annotate_orders(read_order_lines(spark, data_dir), network))


def repair_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired keys of quarantined order lines; fully repaired lines are also written as processed orders."""
    network = _network(spark, data_dir)
    path = new_run_dir(spark, "annotated_orders")
    prep.write_prepared(prep.annotate_orders(read_order_lines(spark, data_dir), network), path)
    repairs = materialize(spark, repair_ops.repair_keys(prep.read_quarantine(spark, path), prep.read_processed(spark, path), network), "order_repairs")
    annotated = prep.annotate_lines(repair_ops.repaired_lines(repairs), network)
    prep.processed_from_annotated(annotated).write.parquet(new_run_dir(spark, "repaired_orders"))
    return repairs.select("row_id", *repair_ops.KEYS, *[f"repaired_{key}" for key in repair_ops.KEYS], "repaired")


def with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle miles from each processed order's current factory to its destination."""
    return prep.with_distance(_processed(spark, data_dir)[0])


def with_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed order's built lead time with its ship mode and distance."""
    return prep.with_lead_time(_processed(spark, data_dir)[0])


def with_adjusted_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed order's profit after the per-mile shipping cost, and its margin on sales."""
    return prep.with_adjusted_profit(_processed(spark, data_dir)[0])


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed delivery time per processed order; unusable reports are saved beside them with a reason."""
    deliveries = spark.read.parquet(f"{data_dir}/deliveries.parquet")
    judged = materialize(spark, delivery_ops.judge_reports(deliveries, _processed(spark, data_dir)[0]), "delivery_reports")
    return delivery_ops.usable_reports(judged)


def delivery_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order lines still waiting after each day, per carrier."""
    deliveries = spark.read.parquet(f"{data_dir}/deliveries.parquet")
    return delivery_ops.delivery_survival(delivery_ops.judge_reports(deliveries, _processed(spark, data_dir)[0]))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected delivery days per carrier and month."""
    totals = delivery_ops.carrier_month_totals(_delivered(spark, data_dir)[0])
    return delivery_ops.carrier_performance(materialize(spark, totals, "carrier_month_totals"))


def carrier_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's own delay against the busiest one, apart from ship mode, distance and region."""
    totals = carrier_ops.carrier_totals(_delivered(spark, data_dir)[0])
    return carrier_ops.carrier_effects(materialize(spark, totals, "carrier_totals"))


def route_change_points(spark: SparkSession, data_dir: str, min_days: int = 30, min_deliveries: int = 10, penalty: float = 3.0) -> DataFrame:
    """Dates on which a route's delivery times shifted, with the level before and after."""
    totals = materialize(spark, shifts.route_day_totals(_delivered(spark, data_dir)[0]), "route_day_totals")
    return shifts.route_change_points(totals, min_days, min_deliveries, penalty)


def _delivered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Network]:
    processed, network = _processed(spark, data_dir)
    deliveries = spark.read.parquet(f"{data_dir}/deliveries.parquet")
    return delivery_ops.usable_reports(delivery_ops.judge_reports(deliveries, processed)), network


def calibrate_ship_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ship mode's assumed delay and speed beside those fitted to observed deliveries."""
    return delivery_ops.calibrate_ship_modes(*_delivered(spark, data_dir))


# --------------------------------------------------------------- reports


def filter_orders(spark: SparkSession, data_dir: str, regions: Choice = None, ship_modes: Choice = None) -> DataFrame:
    """Processed orders in every region and ship mode present (null regions never pass)."""
    return reports.filter_orders(_processed(spark, data_dir)[0], regions, ship_modes)


def destination_demand(spark: SparkSession, data_dir: str, regions: Choice = None, ship_modes: Choice = None) -> DataFrame:
    """Orders, mean lead time and coordinates per destination."""
    processed, network = _processed(spark, data_dir)
    return reports.destination_demand(processed, network, regions, ship_modes)


def relative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marker size per destination from its share of the busiest destination's orders."""
    processed, network = _processed(spark, data_dir)
    return reports.relative_demand(reports.destination_demand(processed, network))


def lead_time_by_ship_mode(spark: SparkSession, data_dir: str, regions: Choice = None, ship_modes: Choice = None) -> DataFrame:
    """Mean lead time and orders per ship mode."""
    return reports.lead_time_by_ship_mode(_processed(spark, data_dir)[0], regions, ship_modes)


def division_summary(spark: SparkSession, data_dir: str, regions: Choice = None, ship_modes: Choice = None) -> DataFrame:
    """Per division: sales, adjusted profit and mean lead time to 2 places, and orders."""
    return reports.division_summary(_processed(spark, data_dir)[0], regions, ship_modes)


def division_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded total sales and adjusted profit per division."""
    return reports.division_totals(_processed(spark, data_dir)[0])


def region_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per region, ranked most frequent first."""
    return reports.region_volume(_processed(spark, data_dir)[0])


def product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed order lines per product."""
    return reports.product_volume(_processed(spark, data_dir)[0])


def lead_time_histogram(spark: SparkSession, data_dir: str, regions: Choice = None, ship_modes: Choice = None) -> DataFrame:
    """Lead-time counts in 30 equal-width bins from minimum to maximum."""
    return reports.lead_time_histogram(_processed(spark, data_dir)[0], regions, ship_modes)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted filter choices: regions and ship modes in orders, catalogue products."""
    processed, network = _processed(spark, data_dir)
    return reports.dimension_values(processed, network)


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 2,000 processed orders (all when fewer) for a scatter plot."""
    return reports.sample_orders(_processed(spark, data_dir)[0], seed=DEFAULT.seed)


def date_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recorded ship delay per mode, flagging faster modes that are not faster."""
    processed, network = _processed(spark, data_dir)
    return reports.date_signal_audit(processed, network)


def lead_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lead time per ship mode."""
    return reports.lead_time_quantiles_approx(_processed(spark, data_dir)[0])


def lead_time_sketches(spark: SparkSession, data_dir: str, months: int = 12, sketch_dir: str | None = None) -> DataFrame:
    """Lead-time quantiles per ship mode over the ``months`` up to each month, from stored monthly summaries.

    Given the ``sketch_dir`` of an earlier run (below the output root), no order is read again.
    """
    saved = spark.read.parquet(sketch_dir) if sketch_dir else materialize(spark, sketches.monthly_sketches(_processed(spark, data_dir)[0]), "lead_time_sketches")
    return sketches.trailing_quantiles(saved, months)


def overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview figures for every combination of region, ship mode and division, and their totals."""
    return reports.overview_cube(_processed(spark, data_dir)[0])


def lead_time_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factory, region and product combinations by the days they add above the mean lead time."""
    return hotspots.lead_time_hotspots(_processed(spark, data_dir)[0])


def avoidable_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping cost per factory and region, and the least it could be from the nearest factory."""
    return shipping_costs.avoidable_shipping_cost(*_processed(spark, data_dir))


# ---------------------------------------------------------------- routes


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (factory, region, mode): mean lead time, distance, margin; orders and units."""
    return route_ops.route_summary(_processed(spark, data_dir)[0])


def lead_time_by_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean lead time and orders per route."""
    return route_ops.lead_time_by_route_month(_processed(spark, data_dir)[0])


def route_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lead time and margin across routes, each route weighted equally."""
    return route_ops.route_baseline(route_summary(spark, data_dir))


def standardize_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the four clustering features per route."""
    return route_ops.standardize_routes(route_summary(spark, data_dir))


def _routes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, route_summary(spark, data_dir), "route_summary")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-of-ten k-means cluster (0-3, by ascending mean lead time) per route."""
    routes = _routes_table(spark, data_dir)
    return route_ops.assign_clusters(route_ops.standardize_routes(routes), routes)


def _clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(spark, route_ops.cluster_routes(_routes_table(spark, data_dir)), "route_clusters")


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label routes; write the labelled routes as CSV with the cluster
    profile and the routes per label beside them."""
    clustered = _clustered(spark, data_dir)
    run = new_run_dir(spark, "route_clusters")
    csv_io.write_csv(clustered.coalesce(1), f"{run}/routes_csv")
    csv_io.write_csv(route_ops.cluster_profile(clustered).coalesce(1), f"{run}/cluster_profile_csv")
    csv_io.write_csv(route_ops.cluster_label_counts(clustered).coalesce(1), f"{run}/label_counts_csv")
    return clustered


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and cluster label per route."""
    return _clustered(spark, data_dir).select(*schemas.ROUTE_KEYS, "cluster", "cluster_label")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled features and route count per cluster."""
    return route_ops.cluster_profile(_clustered(spark, data_dir))


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes per cluster label, most frequent first."""
    return route_ops.cluster_label_counts(_clustered(spark, data_dir))


def slow_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes labelled slow or risky, slowest first."""
    return route_ops.slow_routes(_clustered(spark, data_dir))


def route_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's cluster label by year, beside the year before, to spot routes that turn slow."""
    orders = _processed(spark, data_dir)[0].where(F.col("order_date").isNotNull())
    yearly = materialize(spark, route_ops.route_summary(orders, F.year("order_date").alias("year")), "yearly_routes")
    return route_ops.label_drift(materialize(spark, route_ops.cluster_yearly_routes(yearly), "yearly_route_clusters"))


# ------------------------------------------------------------- scenarios


def _scenario(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The factory comparison and the order profile behind it.

    The profile is small and read several times, so it is saved: the order
    lines are scanned and shuffled once.
    """
    processed, network = _processed(spark, data_dir)
    profile = materialize(spark, scenarios.order_profile(processed), "order_profile")
    return scenarios.compare_factories(processed, network, profile=profile), profile


def compare_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product at every factory under the per-mode lead-time line."""
    return _scenario(spark, data_dir)[0].select(*scenarios.COMPARISON_COLUMNS)


def with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time and profit change of each candidate factory against the current one."""
    return compare_factories(spark, data_dir).select(
        "product_name", "factory", "lead_time_change_pct", "profit_change_pct"
    )


def with_score(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Speed score, profit score and blended score per candidate at balanced priority."""
    return scenarios.with_score(compare_factories(spark, data_dir), priority)


def with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order volume and confidence per product."""
    return scenarios.with_confidence(compare_factories(spark, data_dir))


def with_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit-risk flag of each candidate factory."""
    return scenarios.with_risk_flag(compare_factories(spark, data_dir))


def rank_factories(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Every factory ranked for every product at balanced priority."""
    return scenarios.rank_factories(compare_factories(spark, data_dir), priority)


def recommendations(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Keep-or-reassign decision per product at balanced priority."""
    return scenarios.recommendations(compare_factories(spark, data_dir), priority)


def top_alternatives(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority, top_n: int = 3) -> DataFrame:
    """The ``top_n`` best non-current factories per product."""
    return scenarios.top_alternatives(rank_factories(spark, data_dir, priority), top_n)


def before_after(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Current and recommended factory per product, side by side."""
    return scenarios.before_after(rank_factories(spark, data_dir, priority))


def factories_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's candidate factories ranked by predicted lead time."""
    return scenarios.factories_by_lead_time(compare_factories(spark, data_dir))


def busiest_product(volume: DataFrame) -> str | None:
    """The product with the most processed orders (ties by name)."""
    row = (
        volume
        .orderBy(F.col("orders").desc(), F.col("product_name").asc())
        .select("product_name")
        .first()
    )
    return None if row is None else row[0]


def comparison_view(spark: SparkSession, data_dir: str, product: str | None = None) -> DataFrame:
    """One product's comparison; by default the busiest product's."""
    comparison, profile = _scenario(spark, data_dir)
    if product is None:
        product = busiest_product(scenarios.profile_volume(profile))
    return scenarios.comparison_view(comparison, product if product is not None else "")


def recommend_all_products(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Recommendations at balanced priority, written as a headed CSV."""
    recs = materialize(spark, recommendations(spark, data_dir, priority), "recommendations")
    csv_io.write_csv(recs.coalesce(1), f"{new_run_dir(spark, 'recommendations')}/recommendations_csv")
    return recs


def export_recommendations_csv(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Write the recommendations as CSV and return the rows read back from it."""
    path = f"{new_run_dir(spark, 'recommendations_export')}/recommendations_csv"
    csv_io.write_csv(recommendations(spark, data_dir, priority), path)
    return csv_io.read_csv(spark, path, schema=schemas.RECOMMENDATIONS)


def decision_sheet(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Printable decision per product, with figures as readers see them."""
    return rec_reports.decision_sheet(rank_factories(spark, data_dir, priority))


def reassignment_plan_impact(spark: SparkSession, data_dir: str, plan: dict[str, str] | None = None) -> DataFrame:
    """What a plan (new factory by product) does to each region; by default the balanced recommendations."""
    processed, network = _processed(spark, data_dir)
    profile = materialize(spark, scenarios.order_profile(processed), "order_profile")
    if plan is None:
        recs = scenarios.recommendations(scenarios.compare_factories(processed, network, profile=profile), DEFAULT.priority)
        moves = recs.select("product_name", F.col("recommended_factory").alias("planned_factory"))
    else:
        moves = spark.createDataFrame(list(plan.items()), "product_name string, planned_factory string")
    return scenarios.plan_impact(profile, moves, network)


def recommendation_kpis(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Headline figures of the recommendations."""
    return rec_reports.recommendation_kpis(recommendations(spark, data_dir, priority))


def reassignments(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Products to move, largest lead-time improvement first."""
    return rec_reports.reassignments(recommendations(spark, data_dir, priority))


def risk_alerts(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Recommendations that carry a profit risk."""
    return rec_reports.risk_alerts(recommendations(spark, data_dir, priority))


def profit_impact_ranking(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """All recommendations by profit change, worst first."""
    return rec_reports.profit_impact_ranking(recommendations(spark, data_dir, priority))


def confidence_vs_volume(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Each recommendation's confidence beside the product's order volume."""
    comparison, profile = _scenario(spark, data_dir)
    recs = scenarios.recommendations(comparison, priority)
    return rec_reports.confidence_vs_volume(recs, scenarios.profile_volume(profile))


def co_ordered_products(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Products ordered together but made apart, and whether the recommendations would bring them together."""
    processed, network = _processed(spark, data_dir)
    counted = materialize(spark, basket_ops.baskets(processed), "baskets")
    return basket_ops.co_ordered_products(counted, recommendations(spark, data_dir, priority), network)


def recommendation_backtest(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """For each year, whether the recommendations from earlier orders would have held."""
    processed, network = _processed(spark, data_dir)
    dated = processed.where(F.col("order_date").isNotNull())
    yearly = materialize(spark, scenarios.order_profile(dated, F.year("order_date").alias("year")), "yearly_profile")
    years = sorted(row["year"] for row in yearly.select("year").distinct().collect())
    # The first year has no past and gives no rows, but the columns.
    return union_all([scenarios.backtest_year(yearly, year, network, priority) for year in years or [0]])


def recommendation_certainty(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority, resamples: int = certainty.RESAMPLES, seed: int = DEFAULT.seed) -> DataFrame:
    """How often each recommendation survives when the product's orders are resampled."""
    processed, network = _processed(spark, data_dir)
    saved = materialize(spark, processed.select("row_id", *scenarios.PROFILE_KEYS, "gross_profit", "units", "sales", "lead_time_days", "distance_miles"), "orders_to_resample")
    profile = materialize(spark, scenarios.order_profile(saved), "order_profile")
    recs = materialize(spark, scenarios.recommendations(scenarios.compare_factories(saved, network, profile=profile), priority), "recommendations")
    return certainty.recommendation_certainty(saved, profile, recs, network, priority, resamples, seed)


def factory_load_shift(spark: SparkSession, data_dir: str, priority: float = DEFAULT.priority) -> DataFrame:
    """Orders each factory makes now and would make under the recommendations."""
    comparison, profile = _scenario(spark, data_dir)
    recs = scenarios.recommendations(comparison, priority)
    return rec_reports.factory_load_shift(recs, scenarios.profile_volume(profile))


def priority_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations at each priority from 0 to 1 in steps of 0.05."""
    return rec_reports.priority_sweep(compare_factories(spark, data_dir))


def priority_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priorities at which each product's recommended factory changes."""
    return rec_reports.priority_breakpoints(priority_sweep(spark, data_dir))


def kpis_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline recommendation figures at each priority of the sweep."""
    return rec_reports.kpis_by_priority(priority_sweep(spark, data_dir))


# ---------------------------------------------------------------- models


def _training_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The columns that training reads, saved since every fit reads them, and the feature names."""
    processed, network = _processed(spark, data_dir)
    orders = materialize(spark, processed.select("row_id", *training.INPUT_COLUMNS, training.LABEL), "training_orders")
    return orders, feat.vocabulary(orders, network)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named model inputs, split and label for every modelling row."""
    return feat.encode_features(*_training_inputs(spark, data_dir))


def _fit_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    orders, names = _training_inputs(spark, data_dir)
    frame = training.training_frame(orders)
    return training.held_out_predictions(training.fit_all([name], frame, names)[name], frame)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the least-squares lead-time model."""
    return _fit_one(spark, data_dir, training.LINEAR)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the random-forest lead-time model."""
    return _fit_one(spark, data_dir, training.FOREST)


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the boosted-tree lead-time model."""
    return _fit_one(spark, data_dir, training.BOOSTED)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R2 and rows of each model's held-out predictions."""
    trained = training.train_models(*_training_inputs(spark, data_dir))
    return trained.metrics_frame(spark).select("model", "rmse", "mae", "r2", F.col("test_rows").alias("rows"))


def _save(spark: SparkSession, trained: training.TrainedModels, job: str = "lead_time_model") -> str:
    path = new_run_dir(spark, job)
    model_store.save_model(spark, trained, path)
    return path


def _saved_model(spark: SparkSession, data_dir: str, model_dir: str | None) -> str:
    """The folder of a saved model: the one given, or a newly trained one."""
    return model_dir or _save(spark, training.train_models(*_training_inputs(spark, data_dir)))


def train_lead_time_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the three regressors; save the best with its metadata."""
    trained = training.train_models(*_training_inputs(spark, data_dir))
    _save(spark, trained)
    return trained.metrics_frame(spark)


def train_delivery_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the regressors on observed delivery days; save the best with its metadata."""
    delivered, network = _delivered(spark, data_dir)
    columns = ["row_id", *training.INPUT_COLUMNS, "order_month", "delivery_days"]
    orders = materialize(spark, feat.with_order_month(delivered).select(columns), "delivery_training_orders")
    names = feat.vocabulary(orders, network) + feat.ORDER_MONTH_NAMES
    trained = training.train_models(orders, names, label="delivery_days")
    _save(spark, trained, "delivery_model")
    return trained.metrics_frame(spark)


def model_metrics_table(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Metadata of a saved model, flattened to one row per model; trains one when none is given."""
    return model_store.read_model_metrics(spark, _saved_model(spark, data_dir, model_dir))


def predict_lead_time(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every processed order with a saved model; trains one when none is given."""
    fitted = model_store.load_model(spark, _saved_model(spark, data_dir, model_dir))
    rows = _processed(spark, data_dir)[0].where(F.col("distance_miles").isNotNull())
    return training.predict_lead_time(fitted, rows).select("row_id", "lead_time_days", "predicted_lead_time")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the in-memory and the reloaded best model on the test split."""
    orders, names = _training_inputs(spark, data_dir)
    trained = training.train_models(orders, names)
    reloaded = model_store.load_model(spark, _save(spark, trained))
    test = training.training_frame(orders).where(F.col("split") == "test")
    first = training.predict_lead_time(trained.best_model, test, "first_prediction")
    both = training.predict_lead_time(reloaded, first, "reloaded_prediction")
    return both.select("row_id", F.col("first_prediction").alias("prediction"), "reloaded_prediction")


def top_feature_importances(spark: SparkSession, data_dir: str, k: int = 12, model_dir: str | None = None) -> DataFrame:
    """The best model's k most important named inputs; no rows for a linear model."""
    fitted = model_store.load_model(spark, _saved_model(spark, data_dir, model_dir))
    pairs = training.feature_importances(fitted) or []
    return training.top_importances(spark.createDataFrame(pairs, "feature string, importance double"), k)


def recommend_with_trained_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, priority: float = DEFAULT.priority) -> DataFrame:
    """Recommendations whose lead times come from a saved model; trains one when none is given."""
    fitted = model_store.load_model(spark, _saved_model(spark, data_dir, model_dir))
    processed, network = _processed(spark, data_dir)
    profile = materialize(spark, scenarios.order_profile(processed), "order_profile")
    comparison = scenarios.compare_factories(processed, network, training.model_predictor(fitted), profile=profile)
    return scenarios.recommendations(comparison, priority)


# ----------------------------------------------------------- incremental


def upsert_processed_orders(spark: SparkSession, data_dir: str, cutoffs: list[str] | None = None, state_dir: str | None = None) -> DataFrame:
    """Merge the order lines into a processed-order table, one load cut-off after the other.

    ``cutoffs`` are times in ISO format (UTC unless they say otherwise); by
    default, the ends of calendar quarters up to the latest load. Given the
    ``state_dir`` of an earlier run, the job resumes after its last cut-off;
    without one it starts a new table.
    """
    lines = read_order_lines(spark, data_dir)
    state = OrderState(spark, state_dir or new_run_dir(spark, "processed_orders_state"), _network(spark, data_dir))
    upsert.upsert_by_cutoffs(state, lines, upsert.calendar_cutoffs(lines) if cutoffs is None else [as_utc(c) for c in cutoffs])
    return state.processed()


def stream_into_state(
    spark: SparkSession, data_dir: str, landing_dir: str, max_bytes_per_trigger: int = 1 << 30, columns: tuple[str, ...] | None = None
) -> OrderState:
    """Run the ingest stream over a landing folder of order-line files until caught up.

    The state stores the given columns of the processed orders, or all.
    """
    run = new_run_dir(spark, "order_lines_stream")
    state = OrderState(spark, f"{run}/state", _network(spark, data_dir), columns=columns)
    query = ingest.run_ingest(state, landing_dir, f"{run}/checkpoint", max_bytes_per_trigger)
    query.awaitTermination()
    return state
