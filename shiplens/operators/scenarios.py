"""Re-evaluate every product at every factory and rank the candidates.

The scenario question is "what if this product were made at that factory?".
Only the factory and therefore the distance change; each historical order of
the product is re-scored from every factory. Order lines are first reduced
to one row per (product, destination, region, ship mode) with the sums that
the per-order formulas need; distance, lead time and profit are linear in
those sums, so the fan-out to factories runs on this profile rather than on
the order lines. The profile is bounded by the network size whatever the
number of orders, and the single pass over orders is a partial aggregate,
so a product holding a large share of all lines costs no extra.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens import schemas
from shiplens.config import DEFAULT, Settings, check_priority
from shiplens.functions.numeric import ratio
from shiplens.functions.geo import haversine_sql
from shiplens.operators.network import distance_matrix
from shiplens.operators.prepare import PROCESSED_ORDERS_CTE
from shiplens.sources.tables import Network

# Risk flags of a candidate factory, by the profit change of moving there.
RISK_CURRENT = "N/A (Current)"
RISK_HIGH = "High Risk"
RISK_CAUTION = "Caution"
RISK_LOW = "Low Risk"

KEEP = "Keep"
REASSIGN = "Reassign"

PROFILE_KEYS = ["product_name", "state_province", "region", "ship_mode"]

# A predictor takes candidate rows (one per profile group and factory, with
# columns factory, distance_miles, ship_mode, region, state_province) and
# returns them with a ``predicted_lead_time`` column.
Predictor = Callable[[DataFrame], DataFrame]


#: Profile columns that add up over profiles of the same keys.
PROFILE_SUMS = ["n", "sales_sum", "profit_n", "gp_sum", "units_sum", "margin_n", "gp_per_sales", "units_per_sales", "lead_n", "lead_sum"]


def order_profile(processed: DataFrame, *also: Column) -> DataFrame:
    """Per (product, destination, region, mode): counts and sums for re-scoring.

    ``profit_n``, ``gp_sum`` and ``units_sum`` cover rows where gross profit
    and units are both known (the rows whose adjusted profit is defined);
    ``margin_n``, ``gp_per_sales`` and ``units_per_sales`` additionally need
    non-zero sales. ``lead_n``, ``lead_sum`` and ``distance`` feed the
    per-mode lead-time line. ``also`` are further keys.
    """
    profit_ok = F.col("gross_profit").isNotNull() & F.col("units").isNotNull()
    margin_ok = profit_ok & F.col("sales").isNotNull() & (F.col("sales") != 0)
    lead_ok = F.col("lead_time_days").isNotNull() & F.col("distance_miles").isNotNull()
    return processed.groupBy(*PROFILE_KEYS, *also).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sales").alias("sales_sum"),
        F.count(F.when(profit_ok, 1)).alias("profit_n"),
        F.sum(F.when(profit_ok, F.col("gross_profit"))).alias("gp_sum"),
        F.sum(F.when(profit_ok, F.col("units"))).alias("units_sum"),
        F.count(F.when(margin_ok, 1)).alias("margin_n"),
        F.sum(F.when(margin_ok, F.col("gross_profit") / F.col("sales"))).alias("gp_per_sales"),
        F.sum(F.when(margin_ok, F.col("units") / F.col("sales"))).alias("units_per_sales"),
        F.count(F.when(lead_ok, 1)).alias("lead_n"),
        F.sum(F.when(lead_ok, F.col("lead_time_days"))).alias("lead_sum"),
        F.max(F.when(lead_ok, F.col("distance_miles"))).alias("distance"),
    )


def profile_volume(profile: DataFrame) -> DataFrame:
    """Processed order lines per product, from the profile."""
    return profile.groupBy("product_name").agg(F.sum("n").alias("orders"))


def mode_lead_lines(profile: DataFrame) -> DataFrame:
    """Least-squares line ``a + b d`` of lead time on distance per ship mode.

    Fitted over order rows where both are known. Distance is constant within
    a profile group, so centred sums come exactly from the group sums:
    ``Sxx = sum n (d - mean d)^2`` and ``Sxy = sum (d - mean d)(lead_sum - n mean lead)``.
    The two passes keep the fit numerically stable.
    """
    g = profile.where(F.col("lead_n") > 0).select("ship_mode", "lead_n", "lead_sum", "distance")
    means = g.groupBy("ship_mode").agg(
        (F.sum(F.col("lead_n") * F.col("distance")) / F.sum("lead_n")).alias("_mean_d"),
        (F.sum("lead_sum") / F.sum("lead_n")).alias("_mean_l"),
    )
    centred = g.join(F.broadcast(means), "ship_mode", "inner").withColumn("_dd", F.col("distance") - F.col("_mean_d"))
    fit = centred.groupBy("ship_mode").agg(
        F.first("_mean_d").alias("_mean_d"),
        F.first("_mean_l").alias("_mean_l"),
        F.sum(F.col("lead_n") * F.col("_dd") * F.col("_dd")).alias("_sxx"),
        F.sum(F.col("_dd") * (F.col("lead_sum") - F.col("lead_n") * F.col("_mean_l"))).alias("_sxy"),
        (F.min("distance") < F.max("distance")).alias("_has_line"),
    )
    slope = F.when(F.col("_has_line"), ratio(F.col("_sxy"), F.col("_sxx")))
    return fit.select(
        "ship_mode",
        (F.col("_mean_l") - slope * F.col("_mean_d")).alias("intercept"),
        slope.alias("slope"),
    )


def line_predictor(lines: DataFrame) -> Predictor:
    """Predict lead time as ``intercept + slope * distance`` of the order's mode."""

    def predict(candidates: DataFrame) -> DataFrame:
        return candidates.join(F.broadcast(lines), "ship_mode", "left").withColumn(
            "predicted_lead_time", F.col("intercept") + F.col("slope") * F.col("distance_miles")
        ).drop("intercept", "slope")

    return predict


def compare_factories(
    processed: DataFrame,
    network: Network,
    predictor: Predictor | None = None,
    settings: Settings = DEFAULT,
    profile: DataFrame | None = None,
) -> DataFrame:
    """One row per (product with processed orders, factory), with lead-time and profit changes.

    Without a ``predictor`` the per-mode least-squares line of lead time on
    distance is used. Means and sums skip nulls; ``order_volume`` is the
    product's processed orders and ``total_sales`` its sales, whatever the
    factory.
    """
    if profile is None:
        profile = order_profile(processed)
    if predictor is None:
        predictor = line_predictor(mode_lead_lines(profile))
    matrix = distance_matrix(network, settings).select(
        "factory", "state_province", F.col("distance_miles")
    )
    # The matrix has factories x destinations rows; it is broadcast only when
    # that product is within the bound, else Spark shuffles both sides.
    if network.fits_broadcast("factories", "destinations"):
        matrix = F.broadcast(matrix)
    candidates = predictor(profile.join(matrix, "state_province", "inner"))
    d = F.col("distance_miles")
    pred = F.col("predicted_lead_time")
    c = F.lit(settings.cost_per_unit_mile)
    has_d = d.isNotNull()
    profit = F.when(has_d & (F.col("profit_n") > 0), F.col("gp_sum") - c * d * F.col("units_sum"))
    margin_sum = F.when(
        has_d & (F.col("margin_n") > 0),
        F.lit(100.0) * (F.col("gp_per_sales") - c * d * F.col("units_per_sales")),
    )
    per_factory = candidates.groupBy("product_name", "factory").agg(
        F.sum(F.when(pred.isNotNull(), F.col("n") * pred)).alias("_lead_sum"),
        F.sum(F.when(pred.isNotNull(), F.col("n"))).alias("_lead_n"),
        F.sum(F.when(has_d, F.col("n") * d)).alias("_dist_sum"),
        F.sum(F.when(has_d, F.col("n"))).alias("_dist_n"),
        F.sum(profit).alias("total_adjusted_profit"),
        F.sum(margin_sum).alias("_margin_sum"),
        F.sum(F.when(has_d, F.col("margin_n"))).alias("_margin_n"),
        F.sum("n").alias("order_volume"),
        F.sum("sales_sum").alias("total_sales"),
    )
    current = network.dim("products").select("product_name", F.col("current_factory").alias("_current"))
    compared = per_factory.join(current, "product_name", "left").select(
        "product_name",
        "factory",
        F.coalesce(F.col("factory") == F.col("_current"), F.lit(False)).alias("is_current"),
        ratio(F.col("_lead_sum"), F.col("_lead_n")).alias("avg_predicted_lead_time"),
        ratio(F.col("_dist_sum"), F.col("_dist_n")).alias("avg_distance_miles"),
        "total_adjusted_profit",
        ratio(F.col("_margin_sum"), F.col("_margin_n")).alias("avg_profit_margin_pct"),
        F.col("order_volume").cast("long").alias("order_volume"),
        "total_sales",
    )
    return with_changes(compared)


COMPARISON_COLUMNS = [
    "product_name",
    "factory",
    "is_current",
    "avg_predicted_lead_time",
    "avg_distance_miles",
    "total_adjusted_profit",
    "avg_profit_margin_pct",
    "order_volume",
    "total_sales",
    "lead_time_change_pct",
    "profit_change_pct",
]


def with_changes(compared: DataFrame) -> DataFrame:
    """Lead-time change (% of current lead) and profit change (% of sales) vs the current factory."""
    product = Window.partitionBy("product_name")
    cur_lead = F.max(F.when(F.col("is_current"), F.col("avg_predicted_lead_time"))).over(product)
    cur_profit = F.max(F.when(F.col("is_current"), F.col("total_adjusted_profit"))).over(product)
    return compared.select(
        *[c for c in compared.columns if c not in ("lead_time_change_pct", "profit_change_pct")],
        ratio(F.lit(100.0) * (F.col("avg_predicted_lead_time") - cur_lead), cur_lead).alias("lead_time_change_pct"),
        ratio(F.lit(100.0) * (F.col("total_adjusted_profit") - cur_profit), F.col("total_sales")).alias(
            "profit_change_pct"
        ),
    )


def confidence_expr(order_volume: Column, settings: Settings = DEFAULT) -> Column:
    """``volume / (volume + k)``: low for products with few orders."""
    v = order_volume.cast("double")
    return v / (v + F.lit(settings.confidence_volume))


def risk_flag_expr(is_current: Column, profit_change: Column, settings: Settings = DEFAULT) -> Column:
    return (
        F.when(is_current, F.lit(RISK_CURRENT))
        .when(profit_change < settings.high_risk_below_pct, F.lit(RISK_HIGH))
        .when(profit_change.isNull() | (profit_change < 0), F.lit(RISK_CAUTION))
        .otherwise(F.lit(RISK_LOW))
    )


def score_columns(comparison: DataFrame, priority: Column, keys: list[str]) -> DataFrame:
    """Add speed_score, profit_score and score within each group of ``keys``.

    speed = (max lead - lead) / (max - min); profit = (profit - min) / (max - min);
    each is 0 when max equals min or the value is null (nulls are ignored for
    min and max). score = priority speed + (1 - priority) profit.
    """
    w = Window.partitionBy(*keys)
    lead = F.col("avg_predicted_lead_time")
    prof = F.col("total_adjusted_profit")
    lead_lo, lead_hi = F.min(lead).over(w), F.max(lead).over(w)
    prof_lo, prof_hi = F.min(prof).over(w), F.max(prof).over(w)
    speed = F.coalesce(F.when(lead_hi > lead_lo, (lead_hi - lead) / (lead_hi - lead_lo)), F.lit(0.0))
    profit_score = F.coalesce(F.when(prof_hi > prof_lo, (prof - prof_lo) / (prof_hi - prof_lo)), F.lit(0.0))
    return (
        comparison.withColumn("speed_score", speed)
        .withColumn("profit_score", profit_score)
        .withColumn("score", priority * F.col("speed_score") + (F.lit(1.0) - priority) * F.col("profit_score"))
    )


def with_score(comparison: DataFrame, priority: float = 0.5) -> DataFrame:
    p = check_priority(priority)
    return score_columns(comparison, F.lit(p), ["product_name"]).select(
        "product_name", "factory", "speed_score", "profit_score", "score"
    )


def with_confidence(comparison: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return (
        comparison.groupBy("product_name")
        .agg(F.max("order_volume").alias("order_volume"))
        .withColumn("confidence_score", confidence_expr(F.col("order_volume"), settings))
    )


def with_risk_flag(comparison: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return comparison.select(
        "product_name",
        "factory",
        "profit_change_pct",
        risk_flag_expr(F.col("is_current"), F.col("profit_change_pct"), settings).alias("risk_flag"),
    )


RANKING_COLUMNS = COMPARISON_COLUMNS + ["confidence_score", "risk_flag", "score", "rank"]


def rank_with_priority_column(
    comparison: DataFrame, priority: Column, keys: list[str], settings: Settings = DEFAULT
) -> DataFrame:
    """Ranking within each group of ``keys`` (the product, plus any sweep key)."""
    scored = score_columns(comparison, priority, keys)
    order = Window.partitionBy(*keys).orderBy(
        F.round(F.col("score"), settings.score_decimals).desc(),
        F.col("is_current").desc(),
        F.col("factory").asc(),
    )
    return (
        scored.withColumn("confidence_score", confidence_expr(F.col("order_volume"), settings))
        .withColumn("risk_flag", risk_flag_expr(F.col("is_current"), F.col("profit_change_pct"), settings))
        .withColumn("rank", F.row_number().over(order).cast("int"))
    )


def rank_factories(comparison: DataFrame, priority: float = 0.5, settings: Settings = DEFAULT) -> DataFrame:
    """Every factory for every product, best first, with confidence, risk flag and score.

    Rank orders candidates by score rounded to ``score_decimals`` places
    (descending), then the current factory first, then factory name.
    """
    p = check_priority(priority)
    return rank_with_priority_column(comparison, F.lit(p), ["product_name"], settings).select(*RANKING_COLUMNS)


def recommendations_from_ranking(ranking: DataFrame, keys: list[str] | None = None, also: list[str] | None = None) -> DataFrame:
    """The rank-1 row of each product as a Keep or Reassign decision.

    ``also`` names further columns of the recommended factory to carry along.
    """
    keys = keys or ["product_name"]
    w = Window.partitionBy(*keys)
    current = F.max(F.when(F.col("is_current"), F.col("factory"))).over(w)
    keep = F.col("is_current")
    extra = [k for k in keys if k != "product_name"]
    return (
        ranking.withColumn("current_factory", current)
        .where(F.col("rank") == 1)
        .select(
            *extra,
            "product_name",
            "current_factory",
            F.col("factory").alias("recommended_factory"),
            F.when(keep, F.lit(KEEP)).otherwise(F.lit(REASSIGN)).alias("action"),
            F.when(keep, F.lit(0.0)).otherwise(F.col("lead_time_change_pct")).alias("lead_time_change_pct"),
            F.when(keep, F.lit(0.0)).otherwise(F.col("profit_change_pct")).alias("profit_change_pct"),
            "confidence_score",
            F.when(keep, F.lit(RISK_CURRENT)).otherwise(F.col("risk_flag")).alias("risk_flag"),
            *(also or []),
        )
    )


def recommendations(comparison: DataFrame, priority: float = 0.5, settings: Settings = DEFAULT) -> DataFrame:
    """One decision per product: keep the current factory or move to the best-ranked one."""
    return recommendations_from_ranking(rank_factories(comparison, priority, settings))


def _merged(profile: DataFrame) -> DataFrame:
    """One profile from several that have the same keys."""
    return profile.groupBy(*PROFILE_KEYS).agg(*[F.sum(name).alias(name) for name in PROFILE_SUMS], F.max("distance").alias("distance"))


def backtest_year(yearly: DataFrame, year: int, network: Network, priority: float = 0.5, settings: Settings = DEFAULT) -> DataFrame:
    """What recommendations from the orders before ``year`` promised, and what the orders of that year show.

    ``yearly`` is the order profile with the ``year`` of the order as a further
    key. Both sets have their own lead-time lines. ``held`` tells whether the
    recommended factory ranks first in the year as well. Only products with
    orders in both sets appear.
    """
    past, test = (compare_factories(None, network, None, settings, _merged(yearly.where(rows))) for rows in (F.col("year") < year, F.col("year") == year))
    volume = past.groupBy("product_name").agg(F.max("order_volume").alias("past_orders"))
    promised = recommendations(past, priority, settings).join(volume, "product_name")
    actual = rank_factories(test, priority, settings).select(
        "product_name",
        F.col("factory").alias("recommended_factory"),
        F.col("lead_time_change_pct").alias("lead_change"),
        F.col("profit_change_pct").alias("profit_change"),
        "rank",
        "order_volume",
    )
    keep = F.col("action") == KEEP
    return promised.join(actual, ["product_name", "recommended_factory"]).select(
        F.lit(year).alias("year"),
        "product_name",
        "current_factory",
        "recommended_factory",
        "action",
        "past_orders",
        F.col("order_volume").alias("test_orders"),
        F.col("lead_time_change_pct").alias("promised_lead_time_change_pct"),
        F.col("profit_change_pct").alias("promised_profit_change_pct"),
        F.when(keep, 0.0).otherwise(F.col("lead_change")).alias("actual_lead_time_change_pct"),
        F.when(keep, 0.0).otherwise(F.col("profit_change")).alias("actual_profit_change_pct"),
        (F.col("rank") == 1).alias("held"),
    )


def plan_impact(profile: DataFrame, plan: DataFrame, network: Network, settings: Settings = DEFAULT) -> DataFrame:
    """Lead time, distance and profit per customer region before and after a reassignment plan.

    ``plan`` has one row (product_name, planned_factory) per product to move;
    other products stay. Works on the order profile (see :func:`order_profile`),
    with the same lines, distances and profit rule as :func:`compare_factories`.
    Orders at a factory without a known distance have no prediction or profit.
    """
    current = network.dim("products").select("product_name", "current_factory")
    matrix = distance_matrix(network, settings)
    if network.fits_broadcast("factories", "destinations"):
        matrix = F.broadcast(matrix)
    planned = F.coalesce("planned_factory", "current_factory")
    placed = (
        profile.drop("distance")
        .join(current, "product_name", "left")
        .join(plan, "product_name", "left")
        .withColumn("moved", ~planned.eqNullSafe(F.col("current_factory")))
        .withColumn("place", F.explode(F.array(*[F.struct(F.lit(when).alias("when"), f.alias("factory")) for when, f in (("before", F.col("current_factory")), ("after", planned))])))
        .select("*", "place.when", "place.factory")
    )
    scored = line_predictor(mode_lead_lines(profile))(placed.join(matrix, ["factory", "state_province"], "left"))
    distance, lead = F.col("distance_miles"), F.col("predicted_lead_time")
    profit = F.when(F.col("profit_n") > 0, F.col("gp_sum") - F.lit(settings.cost_per_unit_mile) * distance * F.col("units_sum"))

    def at(when: str, value: Column) -> Column:
        return F.sum(F.when(F.col("when") == when, value))

    def mean(when: str, value: Column) -> Column:
        return ratio(at(when, value * F.col("n")), at(when, F.when(value.isNotNull(), F.col("n"))))

    return scored.groupBy("region").agg(
        at("after", F.col("n")).alias("orders"),
        F.coalesce(at("after", F.when(F.col("moved"), F.col("n"))), F.lit(0)).alias("moved_orders"),
        *[mean(when, value).alias(f"{name}_{when}") for name, value in (("lead_time", lead), ("distance", distance)) for when in ("before", "after")],
        at("before", profit).alias("profit_before"),
        at("after", profit).alias("profit_after"),
    )


def top_alternatives(ranking: DataFrame, top_n: int = 3) -> DataFrame:
    """The ``top_n`` best non-current factories per product, even when the current one wins."""
    w = Window.partitionBy("product_name").orderBy("rank")
    return (
        ranking.where(~F.col("is_current"))
        .withColumn("alt_rank", F.row_number().over(w).cast("int"))
        .where(F.col("alt_rank") <= top_n)
        .select(
            "product_name",
            "alt_rank",
            "factory",
            "lead_time_change_pct",
            "profit_change_pct",
            "confidence_score",
            "risk_flag",
            "score",
        )
    )


def before_after(ranking: DataFrame) -> DataFrame:
    """Two rows per product: the current assignment and the recommended one."""
    cols = ["product_name", "factory", "avg_predicted_lead_time", "total_adjusted_profit"]
    current = ranking.where(F.col("is_current")).select(F.lit("Current").alias("stage"), *cols)
    best = ranking.where(F.col("rank") == 1).select(F.lit("Recommended").alias("stage"), *cols)
    return current.unionByName(best).select(
        "product_name", "stage", "factory", "avg_predicted_lead_time", "total_adjusted_profit"
    )


def factories_by_lead_time(comparison: DataFrame) -> DataFrame:
    """Each product's candidates by predicted lead time, fastest first (nulls last)."""
    w = Window.partitionBy("product_name").orderBy(
        F.col("avg_predicted_lead_time").asc_nulls_last(), F.col("factory").asc()
    )
    return comparison.select(
        "product_name", "factory", "avg_predicted_lead_time", F.row_number().over(w).cast("int").alias("lead_rank")
    )


def comparison_view(comparison: DataFrame, product: str) -> DataFrame:
    """One product's comparison, projected to the report columns."""
    return comparison.where(F.col("product_name") == F.lit(product)).select(
        "factory",
        "is_current",
        "avg_predicted_lead_time",
        "avg_distance_miles",
        "total_adjusted_profit",
        "avg_profit_margin_pct",
        "lead_time_change_pct",
        "profit_change_pct",
    )


RECOMMENDATION_COLUMNS = schemas.RECOMMENDATION_COLUMNS


# Reference SQL (DuckDB): the scenario computed row by row, every processed
# order re-scored from every factory, with the per-mode least-squares line.

COMPARISON_CTE = (
    PROCESSED_ORDERS_CTE
    + """, lines AS (
  SELECT ship_mode, regr_intercept(lead_time_days, distance_miles) AS a,
         regr_slope(lead_time_days, distance_miles) AS b
  FROM processed GROUP BY ship_mode
), scen AS (
  SELECT p.product_name, f.factory, p.ship_mode, p.sales, p.gross_profit, p.units,
         """
    + haversine_sql("f.lat", "f.lon", "d.lat", "d.lon")
    + """ AS dist
  FROM processed p JOIN destinations d ON p.state_province = d.state_province CROSS JOIN factories f
), scored_orders AS (
  SELECT s.product_name, s.factory, s.sales, l.a + l.b * s.dist AS lead, s.dist,
         s.gross_profit - 0.05 * s.dist * s.units AS adj,
         CASE WHEN s.sales <> 0 THEN 100 * (s.gross_profit - 0.05 * s.dist * s.units) / s.sales END AS margin
  FROM scen s LEFT JOIN lines l ON s.ship_mode = l.ship_mode
), per_factory AS (
  SELECT product_name, factory, avg(lead) AS avg_predicted_lead_time, avg(dist) AS avg_distance_miles,
         sum(adj) AS total_adjusted_profit, avg(margin) AS avg_profit_margin_pct,
         count(*) AS order_volume, sum(sales) AS total_sales
  FROM scored_orders GROUP BY product_name, factory
), flagged AS (
  SELECT pf.*, coalesce(pf.factory = pr.current_factory, false) AS is_current
  FROM per_factory pf LEFT JOIN products pr ON pf.product_name = pr.product_name
), comparison AS (
  SELECT product_name, factory, is_current, avg_predicted_lead_time, avg_distance_miles, total_adjusted_profit,
         avg_profit_margin_pct, order_volume, total_sales,
         CASE WHEN cur_lead <> 0 THEN 100 * (avg_predicted_lead_time - cur_lead) / cur_lead END AS lead_time_change_pct,
         CASE WHEN total_sales <> 0 THEN 100 * (total_adjusted_profit - cur_profit) / total_sales END AS profit_change_pct
  FROM (
    SELECT *, max(CASE WHEN is_current THEN avg_predicted_lead_time END) OVER (PARTITION BY product_name) AS cur_lead,
              max(CASE WHEN is_current THEN total_adjusted_profit END) OVER (PARTITION BY product_name) AS cur_profit
    FROM flagged
  )
)
"""
)


def ranking_cte(priority: str = "0.5", keys: str = "product_name", source: str = "comparison") -> str:
    """SQL CTEs ``scored`` and ``ranked`` over ``source`` (ranked within ``keys``)."""
    return f""", scored AS (
  SELECT *,
    coalesce(CASE WHEN max(avg_predicted_lead_time) OVER w > min(avg_predicted_lead_time) OVER w
      THEN (max(avg_predicted_lead_time) OVER w - avg_predicted_lead_time)
           / (max(avg_predicted_lead_time) OVER w - min(avg_predicted_lead_time) OVER w) END, 0) AS speed_score,
    coalesce(CASE WHEN max(total_adjusted_profit) OVER w > min(total_adjusted_profit) OVER w
      THEN (total_adjusted_profit - min(total_adjusted_profit) OVER w)
           / (max(total_adjusted_profit) OVER w - min(total_adjusted_profit) OVER w) END, 0) AS profit_score
  FROM {source} WINDOW w AS (PARTITION BY {keys})
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY round(score, 9) DESC, is_current DESC, factory ASC)
                 AS INTEGER) AS rank,
            max(CASE WHEN is_current THEN factory END) OVER (PARTITION BY {keys}) AS current_factory
  FROM (
    SELECT *, {priority} * speed_score + (1 - {priority}) * profit_score AS score,
           order_volume / (order_volume + 100.0) AS confidence_score,
           CASE WHEN is_current THEN 'N/A (Current)' WHEN profit_change_pct < -5 THEN 'High Risk'
                WHEN profit_change_pct IS NULL OR profit_change_pct < 0 THEN 'Caution' ELSE 'Low Risk' END AS risk_flag
    FROM scored
  )
)
"""


RECOMMENDATION_SELECT = """SELECT product_name, current_factory, factory AS recommended_factory,
       CASE WHEN is_current THEN 'Keep' ELSE 'Reassign' END AS action,
       CASE WHEN is_current THEN 0.0 ELSE lead_time_change_pct END AS lead_time_change_pct,
       CASE WHEN is_current THEN 0.0 ELSE profit_change_pct END AS profit_change_pct,
       confidence_score,
       CASE WHEN is_current THEN 'N/A (Current)' ELSE risk_flag END AS risk_flag
FROM ranked WHERE rank = 1"""

RECOMMENDATIONS_CTE = COMPARISON_CTE + ranking_cte() + ", recs AS (" + RECOMMENDATION_SELECT + ")\n"

COMPARISON_SQL = COMPARISON_CTE + "SELECT * FROM comparison"
CHANGES_SQL = COMPARISON_CTE + "SELECT product_name, factory, lead_time_change_pct, profit_change_pct FROM comparison"
SCORES_SQL = (
    COMPARISON_CTE + ranking_cte() + "SELECT product_name, factory, speed_score, profit_score, score FROM ranked"
)
CONFIDENCE_SQL = (
    COMPARISON_CTE
    + "SELECT product_name, max(order_volume) AS order_volume, max(order_volume) / (max(order_volume) + 100.0) "
    + "AS confidence_score FROM comparison GROUP BY product_name"
)
RISK_FLAGS_SQL = COMPARISON_CTE + ranking_cte() + "SELECT product_name, factory, profit_change_pct, risk_flag FROM ranked"
RANKING_SQL = (
    COMPARISON_CTE
    + ranking_cte()
    + """SELECT product_name, factory, is_current, avg_predicted_lead_time, avg_distance_miles, total_adjusted_profit,
       avg_profit_margin_pct, order_volume, total_sales, lead_time_change_pct, profit_change_pct, confidence_score,
       risk_flag, score, rank FROM ranked"""
)
RECOMMENDATIONS_SQL = COMPARISON_CTE + ranking_cte() + RECOMMENDATION_SELECT
TOP_ALTERNATIVES_SQL = (
    COMPARISON_CTE
    + ranking_cte()
    + """SELECT product_name, alt_rank, factory, lead_time_change_pct, profit_change_pct, confidence_score, risk_flag, score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY product_name ORDER BY rank) AS INTEGER) AS alt_rank
      FROM ranked WHERE NOT is_current) WHERE alt_rank <= 3"""
)
BEFORE_AFTER_SQL = (
    COMPARISON_CTE
    + ranking_cte()
    + """SELECT product_name, 'Current' AS stage, factory, avg_predicted_lead_time, total_adjusted_profit
FROM ranked WHERE is_current
UNION ALL
SELECT product_name, 'Recommended', factory, avg_predicted_lead_time, total_adjusted_profit FROM ranked WHERE rank = 1"""
)
FACTORIES_BY_LEAD_TIME_SQL = (
    COMPARISON_CTE
    + """SELECT product_name, factory, avg_predicted_lead_time,
       CAST(row_number() OVER (PARTITION BY product_name ORDER BY avg_predicted_lead_time ASC NULLS LAST, factory ASC)
            AS INTEGER) AS lead_rank
FROM comparison"""
)
BUSIEST_PRODUCT_COMPARISON_SQL = (
    COMPARISON_CTE
    + """, busiest AS (
  SELECT product_name FROM processed GROUP BY product_name ORDER BY count(*) DESC, product_name ASC LIMIT 1
)
SELECT factory, is_current, avg_predicted_lead_time, avg_distance_miles, total_adjusted_profit, avg_profit_margin_pct,
       lead_time_change_pct, profit_change_pct
FROM comparison WHERE product_name = (SELECT product_name FROM busiest)"""
)

PLAN_IMPACT_SQL = (
    RECOMMENDATIONS_CTE
    + """, miles AS (
  SELECT f.factory, d.state_province, """
    + haversine_sql("f.lat", "f.lon", "d.lat", "d.lon")
    + """ AS dist
  FROM destinations d CROSS JOIN factories f
), placed AS (
  SELECT p.*, coalesce(r.recommended_factory, p.current_factory) AS planned
  FROM processed p LEFT JOIN recs r ON p.product_name = r.product_name
)
SELECT p.region, count(*) AS orders,
       CAST(count(*) FILTER (WHERE p.planned IS DISTINCT FROM p.current_factory) AS BIGINT) AS moved_orders,
       avg(l.a + l.b * b.dist) AS lead_time_before, avg(l.a + l.b * a.dist) AS lead_time_after,
       avg(b.dist) AS distance_before, avg(a.dist) AS distance_after,
       sum(p.gross_profit - 0.05 * b.dist * p.units) AS profit_before,
       sum(p.gross_profit - 0.05 * a.dist * p.units) AS profit_after
FROM placed p LEFT JOIN lines l ON p.ship_mode = l.ship_mode
LEFT JOIN miles b ON b.factory = p.current_factory AND b.state_province = p.state_province
LEFT JOIN miles a ON a.factory = p.planned AND a.state_province = p.state_province
GROUP BY p.region"""
)
