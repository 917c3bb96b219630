"""Shards balanced in bytes, tokens and rows at once.

Vector bin packing: each group of equal texts is a vector of its bytes, tokens
and rows, and goes to the shard with whose remaining capacity it has the
highest dot product; the smallest items then even out the bytes. Small groups
are first bundled by a hash of their text, so the number of items to pack depends
on the number of shards, not on the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.numbering import numbered
from shiplens.llm.token_counts import token_lengths
from shiplens.llm.vocabularies import default_vocabulary
from shiplens.plans.workspace import materialize

SHARDS = 16
#: Bundles of small groups, at least and per shard. A group with more than one such part of all bytes, tokens or rows is packed by itself.
MIN_BUNDLES, BUNDLES_PER_SHARD = 4096, 16
#: Share of the items, the smallest, that is placed by bytes alone.
EVENING_SHARE = 0.25

_TEXT = ["text_hash", "text_crc32", "size"]


def pack_vectors(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; columns are dimensions, each scaled to a total of 1.

    Items go in order of size. A group of many short texts fills a shard with
    rows before bytes, so the last items even out the first dimension alone.
    """
    room = np.full((shards, items.shape[1]), 1 / shards)
    out = np.zeros(len(items), dtype=np.int64)
    order = np.argsort(-items.max(axis=1), kind="stable")
    last = int(np.count_nonzero(items.max(axis=1)) * (1 - EVENING_SHARE))
    for at, i in enumerate(order):
        out[i] = np.argmax(room @ items[i] if at < last else room[:, 0])
        room[out[i]] -= items[i]
    return out


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    size = F.sum("size") if "size" not in keys else F.count("*") * F.col("size")
    return rows.groupBy(*keys).agg(size.alias("bytes"), F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, vocabulary: str | None = None) -> DataFrame:
    """Per document: doc_id, size, text_crc32, n_tokens, shard, and slot (gapless from 0 in each shard).

    ``size`` is the UTF-8 length of the text plus 1. ``vocabulary`` is the path of
    a rank file; by default, TOKENIZER_DIR names its folder.
    A null text counts as empty. Equal texts share a shard, unless they take
    more than a shard's fair part; then they are split over as few as hold
    them. Every row gets a place; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    bundles_in_all = max(MIN_BUNDLES, BUNDLES_PER_SHARD * shards)
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        "text",
    )
    stats = token_lengths(measured, vocabulary or default_vocabulary("byte_bpe_50k.tiktoken"))
    stats = materialize(spark, stats, "shard_sizes").withColumn("bundle", F.pmod(F.xxhash64("text_hash"), F.lit(bundles_in_all)))
    total = stats.agg(F.sum("size").alias("bytes"), F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")).first()
    scale = {name: max(1, total[name] or 0) for name in ("bytes", "tokens", "rows")}
    large = F.lit(False)
    for name, whole in scale.items():
        large = large | (F.col(name) * bundles_in_all > whole)
    groups = _totals(stats, *_TEXT).where(large).toPandas().sort_values(_TEXT, ignore_index=True)
    share = np.array([groups[name] / whole for name, whole in scale.items()], dtype=float).T.reshape(-1, 3)
    groups["parts"] = np.maximum(1, np.ceil(share.max(axis=1, initial=0) * shards - 1e-9)).astype(np.int64)
    groups["first_item"] = bundles_in_all + np.cumsum(groups["parts"]) - groups["parts"]
    singled = spark.createDataFrame([tuple(map(int, row)) for row in groups[[*_TEXT, "parts", "first_item"]].to_numpy()], "text_hash long, text_crc32 long, size long, parts long, first_item long")
    marked = stats.join(F.broadcast(singled), _TEXT, "left")
    bundles = _totals(marked.where("parts is null"), "bundle").toPandas()

    items = np.zeros((bundles_in_all + int(groups["parts"].sum()), 3))
    items[bundles["bundle"].to_numpy(dtype=np.int64)] = np.array([bundles[name] / whole for name, whole in scale.items()], dtype=float).T.reshape(-1, 3)
    items[bundles_in_all:] = np.repeat(share / groups["parts"].to_numpy()[:, None], groups["parts"], axis=0)
    placed = spark.createDataFrame(list(enumerate(pack_vectors(items, shards).tolist())), "item long, shard int")
    item = F.coalesce(F.col("first_item") + F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.col("bundle"))
    rows = marked.withColumn("item", item).join(F.broadcast(placed), "item").select("doc_id", "size", "text_crc32", "n_tokens", "shard")
    return numbered(rows, "shard", ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document; shards are near equal in bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "n_tokens")
