"""How firm a recommendation is: how often it survives when the order history is resampled."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.config import DEFAULT, Settings
from shiplens.functions.numeric import ratio
from shiplens.operators.network import distance_matrix
from shiplens.operators.scenarios import line_predictor, mode_lead_lines, rank_with_priority_column
from shiplens.sources.tables import Network

# Functions for tasks carry their code, so executors need no copy of this module.
register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 200
#: Products with up to this many orders have them drawn one by one.
FEW_ORDERS = 50
_KEYS = ["product_name", "resample"]
_PLACE = ["product_name", "state_province", "ship_mode"]
_SUMS = "product_name string, state_province string, ship_mode string, resample int, n long, profit double, units double"
#: Orders whose draws are worked out together, and groups of orders whose sums are passed on together.
_ROWS = 4096
_GROUPS = 100
#: Tasks among which the orders of one product, destination and ship mode are dealt.
_SHARES = 4
_PARTS = 1 << 31
#: An order is drawn once more for each of these that its hash (below _PARTS) reaches.
_LIMITS = np.array([int(sum(exp(-1) / factorial(k) for k in range(n + 1)) * _PARTS) for n in range(13)])


def _times_drawn_of_few(seed: int) -> Column:
    """How many of the product's draws in a resample fall on the order at ``place``."""
    draws = F.sequence(F.lit(1).cast("long"), F.col("order_volume"))
    return F.size(F.filter(draws, lambda draw: F.pmod(F.xxhash64("product_name", "resample", draw, F.lit(seed)), F.col("order_volume")) == F.col("place")))


def _hashed(values: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
    """xxHash64 of 4-byte integers, each with a hash as its seed, as SQL's ``xxhash64`` continues with a further column."""
    h = (hashes + np.uint64(0x27D4EB2F165667C5 + 4)) ^ (np.asarray(values, np.uint64) * np.uint64(0x9E3779B185EBCA87))
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(0x165667B19E3779F9)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return h ^ (h >> np.uint64(32))


def _times_drawn(keys: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each order (row) is drawn in each resample (column): Poisson numbers with mean 1.

    They come from the hash of row_id, resample and seed; ``keys`` are the hashes of row_id.
    """
    hashes = _hashed(seed & 0xFFFFFFFF, _hashed(np.arange(1, resamples + 1), keys.view(np.uint64)[:, None]))
    return np.searchsorted(_LIMITS, (hashes & np.uint64(_PARTS - 1)).astype(np.int64), side="right").astype(np.float64)


def _resampled_sums(resamples: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums up draws per product, destination, ship mode and resample, for orders sorted by the first three."""

    def passed_on(done: list[tuple]) -> pa.RecordBatch:
        places, sums, known = zip(*done)
        n, profit, units = np.stack(sums, axis=1)
        group, resample = np.nonzero(n)
        unknown = ~np.array(known)[group]
        columns = [pa.array(values, pa.string()).take(pa.array(group)) for values in zip(*places)]
        columns += [pa.array(resample + 1, pa.int32()), pa.array(n[group, resample].astype(np.int64))]
        columns += [pa.array(part[group, resample], mask=unknown) for part in (profit, units)]
        return pa.RecordBatch.from_arrays(columns, [*_PLACE, "resample", "n", "profit", "units"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sums, known, done = None, np.zeros((3, resamples)), False, []
        for batch in batches:
            codes = np.stack([batch.column(name).dictionary_encode("encode").indices.to_numpy() for name in _PLACE])
            edges = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist() + [batch.num_rows]
            there = batch.column("profit").is_valid().to_numpy(zero_copy_only=False)
            values = np.stack([np.ones(batch.num_rows), *[batch.column(name).cast(pa.float64()).fill_null(0).to_numpy() for name in ("profit", "units")]])
            keys = batch.column("key").to_numpy()
            for first, end in zip(edges, edges[1:]):
                here = tuple(batch.column(name)[first].as_py() for name in _PLACE)
                if here != place:
                    if place is not None:
                        done.append((place, sums, known))
                    if len(done) == _GROUPS:
                        yield passed_on(done)
                        done = []
                    place, sums, known = here, np.zeros((3, resamples)), False
                for start in range(first, end, _ROWS):
                    part = slice(start, min(start + _ROWS, end))
                    sums += values[:, part] @ _times_drawn(keys[part], resamples, seed)
                known = known or bool(there[first:end].any())
        if place is not None:
            yield passed_on([*done, (place, sums, known)])

    return summed


def recommendation_certainty(processed: DataFrame, profile: DataFrame, recommendations: DataFrame, network: Network, priority: float, resamples: int = RESAMPLES, seed: int = DEFAULT.seed, settings: Settings = DEFAULT) -> DataFrame:
    """Per recommendation, the share of resamples in which the recommended factory ranks first.

    A resample draws as many of a product's orders as it has, with replacement.
    That is done one by one where there are few. Of many orders, each is drawn
    a Poisson number of times; the total then differs a little, which doesn't
    matter, since scores are scaled within the product. Draws depend on row_id and seed alone. All resamples are
    summed up in one pass over the orders, which are not multiplied, to a few times the size
    of the order ``profile`` for each. The lead-time lines stay those of the full data.
    """
    known = F.col("gross_profit").isNotNull() & F.col("units").isNotNull()
    orders = processed.select("row_id", "product_name", "state_province", "ship_mode", F.when(known, F.col("gross_profit")).alias("profit"), F.when(known, F.col("units")).alias("units"))
    volume = profile.groupBy("product_name").agg(F.sum("n").alias("order_volume"))
    orders = orders.join(F.broadcast(volume) if network.small else volume, "product_name")
    resample = F.explode(F.sequence(F.lit(1), F.lit(resamples)))
    few = F.col("order_volume") <= FEW_ORDERS
    place = F.row_number().over(Window.partitionBy("product_name").orderBy("row_id")) - 1
    by_one = orders.where(few).withColumn("place", place).withColumn("resample", resample).withColumn("times", _times_drawn_of_few(seed)).drop("place")
    of_few = by_one.where("times > 0").select(*_PLACE, "resample", F.col("times").cast("long").alias("n"), (F.col("times") * F.col("profit")).alias("profit"), (F.col("times") * F.col("units")).cast("double").alias("units"))
    of_many = orders.where(~few).select(*_PLACE, "profit", "units", F.xxhash64("row_id").alias("key")).repartition(*_PLACE, F.pmod("key", F.lit(_SHARES))).sortWithinPartitions(*_PLACE).mapInArrow(_resampled_sums(resamples, seed), _SUMS)
    sums = of_many.unionByName(of_few).groupBy(*_KEYS, "state_province", "ship_mode").agg(*[F.sum(name).alias(name) for name in ("n", "profit", "units")])
    matrix = distance_matrix(network, settings).select("factory", "state_province", "distance_miles")
    if network.fits_broadcast("factories", "destinations"):
        matrix = F.broadcast(matrix)
    candidates = line_predictor(mode_lead_lines(profile))(sums.join(matrix, "state_province"))
    lead = F.col("predicted_lead_time")
    compared = candidates.groupBy(*_KEYS, "factory").agg(
        ratio(F.sum(F.col("n") * lead), F.sum(F.when(lead.isNotNull(), F.col("n")))).alias("avg_predicted_lead_time"),
        F.sum(F.col("profit") - F.lit(settings.cost_per_unit_mile) * F.col("distance_miles") * F.col("units")).alias("total_adjusted_profit"),
        F.sum("n").alias("order_volume"),
    )
    recs = recommendations.select("product_name", "current_factory", "recommended_factory", "action")
    marked = compared.join(F.broadcast(recs) if network.small else recs, "product_name").withColumns({"is_current": F.col("factory").eqNullSafe(F.col("current_factory")), "profit_change_pct": F.lit(None).cast("double")})
    first = rank_with_priority_column(marked, F.lit(priority), _KEYS, settings).where("rank = 1")
    certainty = first.groupBy("product_name").agg(F.avg((F.col("factory") == F.col("recommended_factory")).cast("int")).alias("certainty"))
    return recs.join(volume, "product_name").join(certainty, "product_name", "left").select(*recs.columns, "order_volume", "certainty")
