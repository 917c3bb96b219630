"""A dataset manifest as a tree of hashes, and proofs that documents belong to it.

Every document is a leaf. The leaves of a source, in order of their id, are
hashed together three at a time until one hash is left; the hashes of all
sources are joined in the same way to one root. Whoever knows the root can
check a single document with a short path of neighbouring hashes.

Only every fourth level of a tree is saved. Its nodes lie in blocks, each the
bottom of one aligned subtree, so the levels between are hashed anew from a
block when paths are needed, and dropped once the neighbours have been read
off. Paths run from the top down: a block gets the path above it once, for all
of its nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplens.plans.workspace import materialize

#: Nodes that are hashed into one.
FAN_IN = 3
#: Levels from one saved level to the next, and the most nodes of a block.
STEP = 4
BLOCK = FAN_IN**STEP

#: The neighbours before and after a node, level by level, as text to hash.
_PATH = "array<struct<before: string, after: string>>"
_NODES = "tree long, height int, index long, digest string"
_PROOFS = "id long, leaf string, subroot string, proof array<string>, folded_root string"


@dataclass
class Manifest:
    """The saved tables of a manifest. ``root`` is null where there are no documents.

    ``leaves`` tells where each document lies: id, tree, height, index. ``levels``
    hold the blocks of all sources' trees from the leaves up, and ``top_levels``
    those of the tree that joins the sources.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    top_levels: list[DataFrame]
    root: str | None


def record_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns, each as its length in bytes and its text, so no two records read alike."""
    fields = [F.col(f"`{name}`").cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in fields]), 256)


def _digests(docs: DataFrame, columns: list[str], key: str, group: str) -> DataFrame:
    """One row per id: its digest and group. Of rows repeated under one id, the least digest counts."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.struct(record_digest(columns).alias("digest"), F.col(f"`{group}`").cast("string").alias("source")).alias("record"))
    return rows.where("id is not null").groupBy("id").agg(F.min("record").alias("record")).select("id", "record.*")


def _in_order(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add each row's ``index`` in its group by ``key``, and the group's ``size``.

    Rows are sorted into ranges, and a range starts where those before it end,
    so a group with most of the rows is numbered by many tasks.
    """
    order = [group, key]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    saved = materialize(rows.sparkSession, ordered, "manifest_order").withColumn("range", F.shiftright("place", 33))
    parts = saved.groupBy(F.col(group).alias("of"), F.col("range").alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("of", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = saved.join(parts, (saved["range"] == parts["part"]) & saved[group].eqNullSafe(parts["of"]))
    return placed.withColumn("index", F.col("place") + F.col("shift")).drop("place", "range", "of", "part", "shift")


def _height(size: str) -> Column:
    """Levels above the leaves of a tree."""
    full = F.transform(F.sequence(F.lit(0), F.lit(33)), lambda level: F.pow(F.lit(float(FAN_IN)), level))
    return F.size(F.filter(full, lambda leaves: leaves < F.col(size)))


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _subtree(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the given number of levels above them."""
    out = [nodes]
    for _ in range(levels):
        out.append([_hash("".join(out[-1][i : i + FAN_IN])) for i in range(0, len(out[-1]), FAN_IN)])
    return out


def _neighbours(subtree: list[list[str]], i: int) -> list[dict[str, str]]:
    """What is hashed before and after the way up from node ``i``."""
    out = []
    for level in subtree[:-1]:
        first = i - i % FAN_IN
        out.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1 : first + FAN_IN])})
        i //= FAN_IN
    return out


def _fold(node: str, path: list[dict[str, str]]) -> str:
    for level in path:
        node = _hash(level["before"] + node + level["after"])
    return node


def _tops(batches: Iterable[pa.RecordBatch], done: int) -> Iterator[pa.RecordBatch]:
    """The top node of each block's subtree."""
    for batch in batches:
        rows = batch.to_pylist()
        tops = [_subtree(r["nodes"], min(STEP, r["height"] - done))[-1][0] for r in rows]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("height"), batch.column("block"), pa.array(tops, pa.string())], ["tree", "height", "index", "digest"])


def _build(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Saved levels of all trees, and their roots (tree, height, digest), from rows as in _NODES."""
    spark = leaves.sparkSession
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    nodes, levels, roots = leaves, [], []
    for done in range(0, max(tallest, 1), STEP):
        placed = F.sort_array(F.collect_list(F.struct("index", "digest")))
        block = F.floor(F.col("index") / BLOCK).alias("block")
        blocks = nodes.groupBy("tree", "height", block).agg(placed.alias("nodes")).withColumn("nodes", F.col("nodes.digest"))
        levels.append(materialize(spark, blocks, "manifest_level"))
        tops = levels[-1].mapInArrow(lambda batches, done=done: _tops(batches, done), _NODES)
        roots.append(tops.where(F.col("height") <= done + STEP))
        nodes = tops.where(F.col("height") > done + STEP)
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return levels, materialize(spark, found.select("tree", "height", "digest"), "manifest_roots")


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source") -> Manifest:
    """Hash the named columns of every document into one tree per group and one over the groups.

    Groups are in order of their name, a null one first. Rows without ``key``
    are left out. Null columns are told apart from empty ones. An empty table
    has no root.
    """
    spark = docs.sparkSession
    placed = _in_order(_digests(docs, columns, key, group), "source", "id")
    sources = placed.where("index = 0").select("source", F.col("size").alias("leaves"), F.lit(0).alias("all"))
    trees = materialize(spark, _in_order(sources, "all", "source").select(F.col("source").alias("of"), F.col("index").alias("tree"), _height("leaves").alias("height")), "manifest_trees")
    # The first row of a source names its tree; sizes are at hand, so a hot source needs no shuffle by its name alone.
    spread = F.pmod(F.col("index"), F.lit(BLOCK))
    copies = trees.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1))))
    leaves = placed.withColumn("copy", spread).join(copies, (F.col("source").eqNullSafe(F.col("of"))) & (spread == copies["copy"]))
    leaves = materialize(spark, leaves.select("id", "tree", "height", "index", "digest"), "manifest_leaves")
    levels, subroots = _build(leaves.drop("id"))
    total = subroots.count()
    joined = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(total).alias("size"), F.col("tree").alias("index"), "digest")
    top_levels, root = _build(joined.select("tree", _height("size").alias("height"), "index", "digest"))
    found = root.first()
    return Manifest(leaves, levels, top_levels, found and found["digest"])


def _block_paths(batches: Iterable[pa.RecordBatch], done: int) -> Iterator[pa.RecordBatch]:
    """The whole path of every node of a block."""
    for batch in batches:
        trees, indexes, paths = [], [], []
        for r in batch.to_pylist():
            subtree = _subtree(r["nodes"], min(STEP, r["height"] - done))
            for i in range(len(r["nodes"])):
                trees.append(r["tree"])
                indexes.append(r["block"] * BLOCK + i)
                paths.append(_neighbours(subtree, i) + r["path"])
        columns = [pa.array(trees, pa.int64()), pa.array(indexes, pa.int64()), pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "block", "path"])


def _leaf_blocks(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The blocks of leaves, each with the ``path`` above its subtree; ``roots`` holds the path above each tree."""
    above = None
    for level in reversed(range(len(levels))):
        done = level * STEP
        ends = levels[level].where(F.col("height") <= done + STEP).select("tree", "block").join(roots, "tree")
        above = ends if above is None else ends.unionByName(above)
        blocks = levels[level].join(above, ["tree", "block"])
        if level:
            above = blocks.mapInArrow(lambda batches, done=done: _block_paths(batches, done), f"tree long, block long, path {_PATH}")
    return blocks


def _proofs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            steps = min(STEP, r["height"])
            subtree = _subtree(r["nodes"], steps)
            subroot = _fold(subtree[-1][0], r["path"][: r["height"] - steps])
            for claim in r["claims"]:
                at = claim["index"] % BLOCK
                path = _neighbours(subtree, at) + r["path"]
                folded = claim["claimed"] and _fold(claim["claimed"], path)
                out.append((claim["id"], r["nodes"][at], subroot, [x["before"] + x["after"] for x in path], folded))
        kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [()] * 5, kinds)], ["id", "leaf", "subroot", "proof", "folded_root"])


def verify_documents(docs: DataFrame, manifest: Manifest, columns: list[str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """Check documents against a manifest that was built over the same ``columns``.

    Returns a row for every document of the manifest: the ``key``, its ``leaf``
    as recorded, ``subroot`` (its source), ``root``, ``proof`` (the neighbours
    on each level of its path, as text), ``folded_root`` (what the given
    document and the recorded path lead to) and ``verified``. A document that
    is no longer there has no folded root and is not verified; one that the
    manifest doesn't hold gets no row.
    """
    claims = _digests(docs, columns, key, group).select("id", F.col("digest").alias("claimed"))
    located = manifest.leaves.select("id", "tree", "index").join(claims, "id", "left")
    block = F.floor(F.col("index") / BLOCK).alias("block")
    claimed = located.groupBy("tree", block).agg(F.collect_list(F.struct("index", "id", "claimed")).alias("claims"))
    nowhere = manifest.top_levels[0].select("tree").distinct().withColumn("path", F.array().cast(_PATH))
    tops = _leaf_blocks(manifest.top_levels, nowhere)
    tree_paths = tops.mapInArrow(lambda batches: _block_paths(batches, 0), f"tree long, block long, path {_PATH}").select(F.col("block").alias("tree"), "path")
    blocks = _leaf_blocks(manifest.levels, materialize(docs.sparkSession, tree_paths, "manifest_paths"))
    proofs = blocks.join(claimed, ["tree", "block"]).mapInArrow(_proofs, _PROOFS)
    root = F.lit(manifest.root).cast("string")
    verified = F.coalesce(F.col("folded_root") == root, F.lit(False))
    return proofs.select(F.col("id").alias(key), "leaf", "subroot", root.alias("root"), "proof", "folded_root", verified.alias("verified"))
