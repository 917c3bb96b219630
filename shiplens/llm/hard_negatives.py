"""Hard negatives for training embeddings: close vectors with another label.

Scores are exact integers. Components are scaled to integers and multiplied as
matrices modulo a few small primes, which are chosen so that float32 adds up
the products without rounding. The remainders of a score determine it (Chinese
remainder theorem), so equal scores are equal on every machine and ties have a
fixed order.

Every anchor is compared with every vector, in blocks: a block of vectors
stays in one task, and the anchors pass by it. Each block hands on the best few
of each anchor, so what is shuffled afterwards does not depend on how many
vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.plans.workspace import materialize

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Most vectors of a block, about, and fewest where there are many tasks to share them.
MAX_BLOCK, MIN_BLOCK = 65_536, 4096
#: Anchors and vectors that are multiplied at once.
_ANCHORS, _VECTORS = 512, 4096
#: Scores stay below this, so that bounds in percent fit 64 bits.
_LARGEST = 1 << 55
_BEST = "anchor_id long, positive_id long, positive_score long, id long, score long"


def residue_primes(dimensions: int, largest: int) -> list[int]:
    """Primes that float32 can work with exactly, enough to tell scores from -largest to largest apart."""
    found, product = [], 1
    for n in range(1 + 2 * isqrt((1 << 24) // max(dimensions, 1)), 2, -2):
        if all(n % q for q in range(3, isqrt(n) + 1, 2)):
            found.append(n)
            product *= n
            if product > 2 * largest:
                return found
    raise ValueError(f"vectors of {dimensions} dimensions are too long for exact scores")


def residues(codes: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Per prime, the remainders nearest to zero."""
    return [((codes + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, put together from their residues."""
    total, product = np.zeros((len(a[0]), len(b[0])), dtype=np.int64), 1
    for left, right, p in zip(a, b, primes):
        remainder = (left @ right.T).astype(np.int64)
        total += product * ((remainder - total) % p * pow(product, -1, p) % p)
        product *= p
    return np.where(total > product // 2, total - product, total)


class _Block:
    """Vectors of one task, in order of id."""

    def __init__(self, batches: list[pa.RecordBatch], primes: list[int], dimensions: int):
        table = pa.Table.from_batches(batches).sort_by("id")
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        self.codes = _matrix(table.column("codes").combine_chunks(), dimensions)
        self.primes = primes

    def best(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
        """The k highest scores within each of the anchors' windows: anchor, window, id and score.

        Ties go to the smaller id. ``low`` and ``high`` have a row per anchor and
        a column per window. Vectors are met in order of id, so once a window
        has k scores only a higher one can enter.
        """
        own, windows = residues(codes, self.primes), low.shape[1]
        low = low.copy()
        found = np.zeros((4, 0), dtype=np.int64)
        start, size = 0, 8 * k
        while start < len(self.ids):
            chunk = slice(start, start + size)
            scores = exact_products(own, residues(self.codes[chunk], self.primes), self.primes)
            allowed = (labels[:, None] == self.labels[chunk]) == same_label
            allowed &= ids[:, None] != self.ids[chunk]
            new = [found]
            for window in range(windows):
                row, at = np.nonzero(allowed & (scores >= low[:, window, None]) & (scores <= high[:, window, None]))
                new.append(np.stack([row, np.full_like(row, window), self.ids[start + at], scores[row, at]]))
            found = np.concatenate(new, axis=1)
            found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
            group = found[0] * windows + found[1]
            first = np.searchsorted(group, group)
            rank = np.arange(len(group)) - first
            full = rank == k - 1
            low[found[0, full], found[1, full]] = found[3, full] + 1
            found = found[:, rank < k]
            start, size = start + size, min(2 * size, _VECTORS)
        return found


def _matrix(lists: pa.ListArray, dimensions: int) -> np.ndarray:
    """Rows of integers; shorter vectors end in zeros."""
    lengths = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), dimensions), dtype=np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Parts of batches with one block and one kind of row."""
    for batch in batches:
        if batch.num_rows:
            keys = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            for start, end in zip(starts.tolist(), np.r_[starts[1:], len(keys)].tolist()):
                yield int(keys[start]) // 2, bool(keys[start] % 2), batch.slice(start, end - start)


def _compared(batches: Iterable[pa.RecordBatch], primes: list[int], dimensions: int, k: int, percent: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """The best of each block for every anchor: of its own label, or (with ``percent``) within its positives' windows."""
    current, held, block = None, [], None
    for key, is_anchor, part in _runs(batches):
        if key != current:
            current, held, block = key, [], None
        if not is_anchor:
            held.append(part)
            continue
        if not held:
            continue
        block = block or _Block(held, primes, dimensions)
        for at in range(0, part.num_rows, _ANCHORS):
            anchors = part.slice(at, _ANCHORS)
            ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
            codes = _matrix(anchors.column("codes"), dimensions)
            if percent is None:
                low, high = np.full((len(ids), 1), -_LARGEST), np.full((len(ids), 1), _LARGEST)
                row, _, other, score = block.best(ids, labels, codes, low, high, k, same_label=True)
                positive = positive_score = pa.nulls(len(row), pa.int64())
            else:
                positives = anchors.column("positives")
                fields = pa.compute.list_flatten(positives)
                lengths = np.asarray(positives.value_lengths())
                there = np.arange(lengths.max()) < lengths[:, None]
                of_id, of_score = np.zeros((2, *there.shape), dtype=np.int64)
                of_id[there], of_score[there] = fields.field("id").to_numpy(), fields.field("score").to_numpy()
                low = np.where(there, -(-percent[0] * of_score // 100), _LARGEST)
                high = np.where(there, percent[1] * of_score // 100, -_LARGEST)
                row, window, other, score = block.best(ids, labels, codes, low, high, k, same_label=False)
                positive, positive_score = pa.array(of_id[row, window]), pa.array(of_score[row, window])
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), positive, positive_score, pa.array(other), pa.array(score)], ["anchor_id", "positive_id", "positive_score", "id", "score"])


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = SCALE) -> DataFrame:
    """Columns id, label and codes (the components as integers) of the rows that can take part.

    Rows without id, label or vector, or with a component that is null or not
    finite, are left out. Of rows repeated under one id, the least counts.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale))
    finite = ~F.exists(F.col(f"`{vector}`"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(finite & F.col(f"`{vector}`").isNotNull()).select(F.col(f"`{key}`").cast("long").alias("id"), F.struct(F.col(f"`{label}`").cast("long").alias("label"), scaled.alias("codes")).alias("record"))
    return rows.where("id is not null and record.label is not null").groupBy("id").agg(F.min("record").alias("record")).select("id", "record.*")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the highest-scoring vectors of other labels that score clearly lower than the positive.

    ``vectors`` is the result of :func:`usable_vectors`; the condition
    ``anchors`` on ``id`` picks those to mine for. An anchor's positives are the
    ``positives`` closest vectors of its label. Negatives score between
    ``percent`` of the positive's score. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; an anchor without
    positives, or a positive without negatives, has no row. Shorter vectors
    count as ending in zeros. Scores too large for 64 bits are an error.
    """
    spark = vectors.sparkSession
    saved = materialize(spark, vectors, "embedding_codes")
    size = saved.agg(F.count("*").alias("rows"), F.max(F.size("codes")).alias("dimensions"), F.max(F.greatest(F.abs(F.array_max("codes").cast("double")), F.abs(F.array_min("codes").cast("double")))).alias("largest")).first()
    dimensions = max(size["dimensions"] or 0, 1)
    bound = dimensions * int(size["largest"] or 0) ** 2
    if bound >= _LARGEST:
        raise ValueError("components are too large for exact scores")
    primes = residue_primes(dimensions, bound)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-size["rows"] // MAX_BLOCK), min(tasks, size["rows"] // MIN_BLOCK))
    dealt = saved.select("id", "label", "codes", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_anchor"))
    chosen = saved.where(anchors)

    def best(asking: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        everywhere = asking.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))).withColumn("is_anchor", F.lit(True))
        met = dealt.unionByName(everywhere, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "is_anchor")
        found = met.mapInArrow(lambda batches: _compared(batches, primes, dimensions, k, within), _BEST)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    closest = best(chosen, positives, None).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = materialize(spark, chosen.join(closest, chosen["id"] == closest["anchor_id"]).select("id", "label", "codes", "positives"), "anchor_positives")
    found = best(asking, negatives, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
