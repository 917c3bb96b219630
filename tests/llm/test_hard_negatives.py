"""Exact scores and mined negatives against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiplens.llm import hard_negatives


@pytest.mark.parametrize("dimensions, largest", [(1, 3), (64, 256), (700, 40_000), (5, 2**24)])
def test_products_are_exact(dimensions, largest):
    rng = np.random.default_rng(dimensions)
    a, b = (rng.integers(-largest, largest + 1, (n, dimensions)) for n in (7, 9))
    a[0], b[0] = largest, -largest
    primes = hard_negatives.residue_primes(dimensions, dimensions * largest**2)
    found = hard_negatives.exact_products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
    assert (found == a @ b.T).all()


def _all_pairs(rows, anchors):
    ids, labels, codes = (np.array([r[i] for r in rows]) for i in range(3))
    out = set()
    for i in np.flatnonzero(anchors(ids)):
        scores = codes @ codes[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            out |= {tuple(map(int, (ids[i], ids[p], rank, ids[j], scores[p], scores[j]))) for rank, j in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block", [65_536, 50])
def test_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "MAX_BLOCK", block)
    rng = np.random.default_rng(1)
    # Coarse vectors give many ties; the last third are copies of one vector.
    vectors = rng.integers(-2, 4, (300, 6)) / 4
    vectors[200:] = vectors[200]
    rows = [(i * 7 - 90, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5001, [1.0, None], 1), (5002, [float("nan")] * 6, 1), (5003, [float("inf")] * 6, 2), (5004, [0.5] * 6, None), (None, [0.5] * 6, 1), rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, CODES string")
    usable = hard_negatives.usable_vectors(table)
    got = hard_negatives.mine_hard_negatives(usable, F.col("id") % 4 == 0).collect()
    wanted = _all_pairs([(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows], lambda ids: ids % 4 == 0)
    assert len(got) == len(wanted) > 500 and set(map(tuple, got)) == wanted
    assert hard_negatives.mine_hard_negatives(usable.limit(0), F.col("id") % 4 == 0).count() == 0


def test_scores_beyond_64_bits_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9, 1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError):
        hard_negatives.mine_hard_negatives(hard_negatives.usable_vectors(table), F.col("id") == 1)
