"""Resampling of many orders: each is read once, however many resamples there are."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shiplens.operators import certainty


def test_sums_of_draws_do_not_multiply_the_orders():
    # Made-up orders: two groups of many, sorted, cut into batches in the middle of a group.
    n = 30_000
    names = ["Bar"] * (n // 2) + ["Gum"] * (n // 2)
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, n)
    orders = pa.RecordBatch.from_pydict({"product_name": names, "state_province": ["Alpha"] * n, "ship_mode": ["Same Day"] * n, "profit": [2.0] * (n // 2) + [None] * (n // 2), "units": [3] * (n // 2) + [None] * (n // 2), "key": keys})
    whole = list(certainty._resampled_sums(50, 42)(iter([orders])))
    cut = list(certainty._resampled_sums(50, 42)(iter([orders.slice(0, 7_000), orders.slice(7_000)])))
    assert whole == cut and [b.num_rows for b in whole] == [100]
    bar, gum = whole[0].slice(0, 50), whole[0].slice(50)
    for batch in (bar, gum):
        drawn = np.array(batch.column("n"))
        assert abs(drawn.mean() - n / 2) < 100 and 60 < drawn.std() < 200
    assert np.allclose(np.array(bar.column("profit")), 2 * np.array(bar.column("n"))) and np.allclose(np.array(bar.column("units")), 3 * np.array(bar.column("n")))
    assert gum.column("profit").null_count == gum.column("units").null_count == 50


def test_draws_depend_on_row_resample_and_seed_as_in_sql(spark):
    rows = spark.range(-500, 500).select(F.xxhash64("id").alias("key"), *[F.pmod(F.xxhash64("id", F.lit(r), F.lit(7)), F.lit(1 << 31)).alias(f"r{r}") for r in (1, 2, 3)]).collect()
    times = certainty._times_drawn(np.array([r.key for r in rows]), 3, 7)
    assert times.tolist() == [[float(sum(draw >= limit for limit in certainty._LIMITS)) for draw in r[1:]] for r in rows]
