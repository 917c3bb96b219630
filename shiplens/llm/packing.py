"""Training batches from length buckets that waste the least padding.

Sequences are padded to the width of their bucket. The widths are chosen by
dynamic programming over the histogram of all lengths, which finds the least
total padding for the given number of buckets. Inside a bucket, as many
sequences form a batch as the token budget holds at that width.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.numbering import numbered
from shiplens.llm.text_arrays import pieces, ragged_positions
from shiplens.llm.token_counts import PartEncoder, encoder_of, read_ranks
from shiplens.llm.vocabularies import default_vocabulary
from shiplens.plans.workspace import materialize

#: Longest sequence; a longer document continues in further sequences.
MAX_LENGTH = 4096
BUCKETS = 16
#: Tokens of a batch, padding included.
BATCH_TOKENS = 65_536


def bucket_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Widths of at most ``buckets`` buckets with the least padding; ``lengths`` are distinct and ascending."""
    n = len(lengths)
    rows = np.r_[0, np.cumsum(counts)].astype(float)
    tokens = np.r_[0, np.cumsum(counts * lengths)].astype(float)
    least = np.r_[0.0, np.full(n, np.inf)]
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        new[0] = 0.0
        for end in range(1, n + 1):
            padded = least[:end] + lengths[end - 1] * (rows[end] - rows[:end]) - (tokens[end] - tokens[:end])
            choice[end] = np.argmin(padded)
            new[end] = padded[choice[end]]
        least = new
        choices.append(choice)
    widths, end = [], n
    for choice in reversed(choices):
        if end:
            widths.append(lengths[end - 1])
            end = choice[end]
    return np.array(widths[::-1], dtype=np.int64)


def pack_sequences(lengths: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place every document of (doc_id, n_tokens) in padded batches.

    Returns a row per sequence: doc_id, part (from 0; a document longer than
    ``max_length`` has several), first_token, n_tokens, width (its bucket's
    padded length), batch (from 0 in each bucket) and place (from 0 in each
    batch). Documents without tokens get a sequence of length 0. Within a
    bucket, the order is by hash. An empty table gives an empty table.
    """
    n = F.coalesce("n_tokens", F.lit(0))
    parts = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(n / max_length) - 1, F.lit(0)).cast("int")))
    cut = lengths.select("doc_id", n.alias("total"), parts.alias("part")).withColumn("first_token", F.col("part").cast("long") * max_length)
    sequences = cut.select("doc_id", "part", "first_token", F.least(F.col("total") - F.col("first_token"), F.lit(max_length)).alias("n_tokens"))
    return place_sequences(sequences, max_length, buckets, batch_tokens)


def place_sequences(sequences: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Add width, batch and place to sequences that are ready (doc_id, part, n_tokens and any other columns)."""
    spark = sequences.sparkSession
    if max_length < 1 or batch_tokens < max_length:
        raise ValueError("a batch must hold at least one sequence of the greatest length")
    columns = sequences.columns
    sequences = materialize(spark, sequences, "sequences")
    histogram = sequences.groupBy("n_tokens").count().toPandas().sort_values("n_tokens")
    known = histogram["n_tokens"].to_numpy(dtype=np.int64)
    widths = bucket_widths(known, histogram["count"].to_numpy(dtype=np.int64), buckets)
    width_of = widths[np.searchsorted(widths, known)] if len(known) else known
    table = spark.createDataFrame(list(zip(known.tolist(), width_of.tolist())), "n_tokens long, width long")
    rows = numbered(sequences.join(F.broadcast(table), "n_tokens").withColumn("order", F.xxhash64("doc_id", "part")), "width", ["order", "doc_id", "part"], "row")
    per_batch = F.floor(batch_tokens / F.greatest("width", F.lit(1)))
    return rows.select(*columns, "width", F.floor(F.col("row") / per_batch).alias("batch"), (F.col("row") % per_batch).alias("place"))


def id_type(ranks: dict[bytes, int]) -> str:
    """How ids are stored: in 16 bits if the vocabulary fits, which halves what is written and shuffled, else in 32."""
    return "<u2" if max(ranks.values()) < 1 << 16 else "<u4"


def _sequences(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int], max_length: int) -> Iterator[pa.RecordBatch]:
    stored = np.dtype(id_type(ranks))
    encoder = PartEncoder(encoder_of(ranks))
    for piece in pieces(batches):
        tokens, lengths = encoder.encode(piece.column("text").to_pylist())
        parts = np.maximum(-(-lengths // max_length), 1)
        row = np.repeat(np.arange(len(lengths)), parts)
        part = ragged_positions(parts)
        first = part * max_length
        n = np.minimum(lengths[row] - first, max_length)
        ends = (stored.itemsize * np.r_[0, np.cumsum(n)]).astype(np.int32)
        ids = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(tokens.astype(stored))])
        columns = [piece.column("doc_id").take(pa.array(row)), pa.array(part.astype(np.int32)), pa.array(first), pa.array(n), ids]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "first_token", "n_tokens", "ids"])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, max_length: int = MAX_LENGTH) -> DataFrame:
    """Encode texts and place them in padded batches: as :func:`pack_sequences`, with the ``ids`` of each sequence
    as binary: little-endian unsigned integers of the size that :func:`id_type` gives.

    A null text counts as empty. ``vocabulary`` is the path of a rank file; by
    default, TOKENIZER_DIR names its folder.
    """
    ranks = read_ranks(vocabulary or default_vocabulary("byte_bpe_50k.tiktoken"))
    source = docs.select("doc_id", "text")
    schema = source.select("doc_id").withColumns({"part": F.lit(0), "first_token": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long"), "ids": F.lit(b"")}).schema
    return place_sequences(source.mapInArrow(lambda batches: _sequences(batches, ranks, max_length), schema), max_length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
