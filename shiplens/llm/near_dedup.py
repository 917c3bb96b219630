"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. MinHash minima, taken a few at a
time, are the band keys under which similar documents meet; the low bits of
the minima, packed, estimate how similar two that met are. Documents that
could be linked are gathered into candidate groups, and links are decided
there on the full shingle sets.

Documents with equal sets count as one from the start, so thousands of copies
cost one comparison. A group too large for one task is dealt into blocks, twice
and each time anew, which connects most of what is alike. Only members outside
the largest connected part are then compared with the whole group, so a group of
near copies sends rows in proportion to its members. No pair is left out that
could connect two parts. Only a large group without likeness inside, which the
candidate search seldom lets through, costs more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.components import connected_components
from shiplens.llm.text_arrays import LOWER, hash_words, mix, pieces, ragged_positions, rolling_hash, split_words, utf8, whole_keys
from shiplens.plans.workspace import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Minima in a band; the number of bands follows from the similarity.
BAND_ROWS = 5
#: Chance that two documents just similar enough share no band.
MISSED = 1e-6
#: Estimates this many standard errors below the similarity still count as candidates.
SLACK = 5.0
#: Members of a candidate bucket, and shingles of a candidate group, that one task compares with as many others.
BUCKET_BLOCK = 4096
GROUP_BLOCK = 2_000_000

_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary"
_LINKS = "a long, b long"
_ZERO_NIBBLES = np.uint64(0x1111111111111111)


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and their number per text.

    Letters A-Z count as a-z. A text with fewer than ``size`` words has one
    shingle, the whole sequence; one without words has none.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    words = split_words(data, offsets)
    hashes = hash_words(data, words)
    per_text = words.per_text
    text = np.repeat(np.arange(len(column)), per_text)
    shingles = rolling_hash(hashes, size)
    at = np.flatnonzero(text[: len(shingles)] == text[size - 1 :]) if len(shingles) else np.zeros(0, np.int64)
    shingles, text = shingles[at], text[at]
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    if len(short):
        whole = np.array([rolling_hash(hashes[words.bounds[i] : words.bounds[i + 1]], per_text[i])[0] for i in short], dtype=np.uint64)
        shingles, text = np.r_[shingles, mix(whole + per_text[short].astype(np.uint64))], np.r_[text, short]
        order = np.argsort(text, kind="stable")
        shingles, text = shingles[order], text[order]
    codes = mix(shingles ^ mix(text.astype(np.uint64)))
    order = np.argsort(codes)
    first = np.ones(len(codes), dtype=bool)
    first[order[1:]] = codes[order[1:]] != codes[order[:-1]]
    return shingles[first], np.bincount(text[first], minlength=len(column))


def _signatures(batches: Iterable[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    k = bands * BAND_ROWS
    random = np.random.default_rng(k)
    factors = random.integers(0, 2**31, k, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, k, dtype=np.uint32)
    for piece in pieces(batches):
        shingles, counts = shingle_sets(piece.column("text"), size)
        filled = counts > 0
        starts = (np.cumsum(counts) - counts)[filled]
        minima = np.zeros((k, piece.num_rows), dtype=np.uint32)
        sums = np.zeros((2, piece.num_rows), dtype=np.uint64)
        if len(starts):
            low = shingles.astype(np.uint32)
            for i in range(k):
                minima[i, filled] = np.minimum.reduceat((low ^ shifts[i]) * factors[i], starts)
            sums[0, filled] = np.add.reduceat(mix(shingles), starts)
            sums[1, filled] = np.add.reduceat(mix(~shingles), starts)
        keys = np.zeros((piece.num_rows, bands), dtype=np.uint64)
        for band in range(bands):
            key = np.full(piece.num_rows, band, dtype=np.uint64)
            for row in minima[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                key = mix(key ^ row)
            keys[:, band] = key
        nibbles = np.zeros((piece.num_rows, -(-k // 16) * 16), dtype=np.uint8)
        nibbles[:, :k] = (minima & np.uint32(15)).T
        bits = nibbles[:, ::2] | (nibbles[:, 1::2] << 4)
        band_lists = pa.ListArray.from_arrays(np.arange(piece.num_rows + 1, dtype=np.int32) * bands, keys.ravel().view(np.int64))
        packed = pa.array([row.tobytes() for row in bits], pa.binary())
        columns = [piece.column("doc_id"), pa.array(counts), *(pa.array(x.view(np.int64)) for x in sums), band_lists, packed]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def _dealt(members: DataFrame, sizes: DataFrame, group: str, block: int) -> DataFrame:
    """Cells (key, id, component, asks) of bounded size: whole groups, and for larger ones two deals of their members."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    deals = F.explode(F.when(blocks > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = members.join(sizes, group).withColumn("deal", deals)
    key = F.xxhash64(group, "deal", F.pmod(F.xxhash64("id", "deal"), blocks))
    return dealt.select(key.alias("key"), "id", F.col("id").alias("component"), F.lit(True).alias("asks"))


def _unconnected(members: DataFrame, group: str, block: int, links: DataFrame) -> DataFrame:
    """Cells in which the members outside a group's largest connected part meet all others.

    ``members`` are those of large groups: id, group and weight.
    """
    within = links.join(members.select(F.col("id").alias("a")).distinct(), "a", "left_semi")
    parts = connected_components(within)
    placed = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = materialize(members.sparkSession, placed, "large_groups")
    sizes = placed.groupBy(group, "component").agg(F.sum("weight").alias("weight"))
    whole = sizes.groupBy(group).agg(F.max(F.struct("weight", "component")).alias("largest"), F.sum("weight").alias("whole"))
    left = F.col("whole") - F.col("largest.weight")
    whole = whole.where(left > 0).select(group, F.col("largest.component").alias("main"), F.ceil(left / block).cast("int").alias("asking"), F.ceil(F.col("whole") / block).cast("int").alias("asked"))
    split = placed.join(whole, group)

    def cells(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("asking", "asked") if asks else ("asked", "asking")
        met = rows.withColumn("own", F.pmod(F.xxhash64("id", F.lit(own)), F.col(own)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = ("own", "other") if asks else ("other", "own")
        return met.select(F.xxhash64(group, *pair).alias("key"), "id", "component", F.lit(asks).alias("asks"))

    return cells(split.where("component <> main"), True).unionByName(cells(split, False))


def linked_in_groups(members: DataFrame, sizes: DataFrame, group: str, block: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect whatever ``compare`` links within each group.

    ``members`` has id, group and weight; ``sizes`` the total weight of each group
    as size. ``compare`` turns cells into links. Both tables should be saved ones.
    """
    links = materialize(members.sparkSession, compare(_dealt(members, sizes, group, block)), "near_links")
    large = sizes.where(F.col("size") > block)
    if large.isEmpty():
        return links
    return links.unionByName(compare(_unconnected(members.join(large.select(group), group), group, block, links)))


def _connect(label: np.ndarray, asking: np.ndarray, linked_to: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the parts ``label`` tells apart, found by asking what each of some members is linked with."""
    label = label.copy()
    links = []
    for i in asking.tolist():
        found = linked_to(i)
        others, where = np.unique(label[found], return_index=True)
        new = others != label[i]
        if new.any():
            links += [(i, int(found[j])) for j in where[new]]
            label[np.isin(label, others[new])] = label[i]
            if (label == label[0]).all():
                break
    return links


def _groups(table: pa.Table) -> Iterator[tuple[int, int]]:
    keys = table.column("key").to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return zip(starts.tolist(), np.r_[starts[1:], len(keys)].tolist())


def _link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])


def _candidates(batches: Iterable[pa.RecordBatch], percent: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """Links between members of a bucket whose packed bits may come from similar sets."""
    share = percent / 100
    by_chance = 1 / 16
    expected = share + (1 - share) * by_chance
    least = hashes * expected - SLACK * math.sqrt(hashes * expected * (1 - expected))

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        unlike = a ^ b
        unlike |= unlike >> np.uint64(2)
        unlike |= unlike >> np.uint64(1)
        return hashes - np.bitwise_count(unlike & _ZERO_NIBBLES).sum(axis=-1, dtype=np.int64) >= least

    for table in whole_keys(batches):
        ids = table.column("id").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        spans = np.array(list(_groups(table)))
        first = np.repeat(spans[:, 0], spans[:, 1] - spans[:, 0])
        component, asks = table.column("component").to_numpy(), table.column("asks").to_numpy()
        near_first = similar(bits, bits[first])
        new = near_first & (component != component[first])
        links = list(zip(first[new].tolist(), np.flatnonzero(new).tolist()))
        apart = np.add.reduceat(~near_first, spans[:, 0])
        for start, end in spans[(apart > 0) & (spans[:, 1] - spans[:, 0] > 2)].tolist():
            own = bits[start:end]
            links += [(start + a, start + b) for a, b in _connect(component[start:end], np.flatnonzero(asks[start:end]), lambda i: np.flatnonzero(similar(own, own[i])))]
        yield _link_batch(ids, links)


def _exact_links(batches: Iterable[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents of a group whose shingle sets are similar enough."""
    for table in whole_keys(batches):
        ids, component, asks = (table.column(c).to_numpy() for c in ("id", "component", "asks"))
        links = []
        for start, end in _groups(table):
            shingles, counts = shingle_sets(table.column("text").slice(start, end - start).combine_chunks(), size)
            ends = np.cumsum(counts)
            _, which, holders = np.unique(shingles, return_inverse=True, return_counts=True)
            owners = np.repeat(np.arange(end - start), counts)[np.argsort(which, kind="stable")]
            lists = np.cumsum(holders) - holders

            def linked(i: int) -> np.ndarray:
                own = which[ends[i] - counts[i] : ends[i]]
                with_own = owners[np.repeat(lists[own], holders[own]) + ragged_positions(holders[own])]
                common = np.bincount(with_own, minlength=end - start)
                return np.flatnonzero(100 * common >= percent * (counts[i] + counts - common))

            links += [(start + a, start + b) for a, b in _connect(component[start:end], np.flatnonzero(asks[start:end]), linked)]
        yield _link_batch(ids, links)


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``size``-word shingles have at
    least ``percent`` of their union in common. ``component_id`` is the least
    doc_id that links lead to; ``kept`` is true for the document of that id. A
    null or blank text has no shingles and no links. ``doc_id`` must identify a
    text; rows without one are left out. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    bands = band_count(percent)
    signed = materialize(spark, texts.mapInArrow(lambda batches: _signatures(batches, size, bands), _SIGNATURES), "minhash_signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    least = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id"))
    sets = materialize(spark, least, "shingle_sets")
    heads = sets.select("id").join(signed.select(F.col("doc_id").alias("id"), "bands", "bits"), "id")

    keys = heads.select("id", F.explode("bands").alias("band"), F.lit(1).alias("weight"))
    shared = materialize(spark, keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "shared_bands")

    def alike(cells: DataFrame) -> DataFrame:
        buckets = cells.join(heads.select("id", "bits"), "id").repartition("key").sortWithinPartitions("key")
        return buckets.mapInArrow(lambda batches: _candidates(batches, percent, bands * BAND_ROWS), _LINKS)

    groups = connected_components(linked_in_groups(keys, shared, "band", BUCKET_BLOCK, alike))
    sized = materialize(spark, groups.join(sets.select("id", F.col("n_shingles").alias("weight")), "id"), "candidate_groups")
    total = sized.groupBy("component").agg(F.sum("weight").alias("size"))

    def similar(cells: DataFrame) -> DataFrame:
        with_text = texts.join(cells.hint("shuffle_hash"), texts["doc_id"] == F.col("id")).select("key", "id", "component", "asks", "text")
        return with_text.repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: _exact_links(batches, size, percent), _LINKS)

    links = linked_in_groups(sized.withColumnRenamed("component", "candidates"), total.withColumnRenamed("component", "candidates"), "candidates", GROUP_BLOCK, similar)
    found = connected_components(links)

    classes = sets.join(found, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", *same_set).join(classes, same_set, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without all but the first (by doc_id) of each near-duplicate class.

    Columns stay as they are. Rows without doc_id are kept.
    """
    gone = near_duplicates(docs, size, percent).where(~F.col("kept")).select(F.col("doc_id").alias("repeated_id"))
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == gone["repeated_id"], "left_anti")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents on three-word shingles, 85% or more in common."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)
