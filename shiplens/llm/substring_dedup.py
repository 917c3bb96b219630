"""Removal of passages that an earlier document already contains.

Every run of ``window`` words is hashed (Rabin-Karp) and compared across the
corpus. A word goes when some window over it also starts in a document with a
smaller ``doc_id``; overlapping windows merge into maximal intervals.

Shipping a row per window would multiply the corpus, so neighbouring windows
travel together. Each window picks an anchor, the least hash among the shorter
word runs inside it: equal windows have equal anchors, and neighbours mostly
share one. Spark groups by anchor, and windows are compared inside the group.
Anchors that a large part of the corpus shares are found by counting first;
their windows travel alone under their own hash. Within a task, repeats are
settled before the shuffle, so a passage that fills the corpus arrives at most
once from each piece of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.columns import free_name, without
from shiplens.llm.text_arrays import hash_words, mix, pieces, ragged_positions, rolling_hash, rolling_min, split_words, utf8, whole_keys
from shiplens.plans.workspace import materialize

WINDOW = 50
#: Bytes of each window's hash, which travels whole: windows are only compared by it.
HASH_BYTES = 8
#: Most windows of a row, and about the most of a batch of rows, so that their hashes fit an array of bytes.
MAX_RUN, MAX_BATCH = 1 << 20, 1 << 26
#: Anchors with more rows than this, and more than a MAX_COMMON-th of all, are common.
COMMON_ROWS = 1000
#: Most common anchors there can be; they are sent to every task (8 bytes each).
MAX_COMMON = 1_000_000

_ROWS = "key long, doc_id long, first int, n int, hashes binary"
_SPANS = "doc_id long, first int, end int"


def _hashed_windows(piece: pa.RecordBatch, window: int):
    """Of every window in a piece: doc_id, first word, hash and anchor."""
    data, offsets = utf8(piece.column("text"))
    words = split_words(data, offsets)
    hashes = hash_words(data, words)
    count = max(0, len(hashes) - window + 1)
    text = np.repeat(np.arange(piece.num_rows), words.per_text)[:count]
    at = np.flatnonzero(words.bounds[1:][text] - np.arange(count) >= window)
    text = text[at]
    gram = max(1, window // 3)
    anchors = rolling_min(rolling_hash(hashes, gram), window - gram + 1)[at] if len(at) else np.zeros(0, np.uint64)
    ids = piece.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    return ids[text], at - words.bounds[text], rolling_hash(hashes, window)[at], anchors


def _run_starts(doc: np.ndarray, first: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where a new run of neighbouring windows of one document with equal ``same`` begins."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + 1) | (first[1:] % MAX_RUN == 0)
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _least_doc(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The least doc_id among the entries with the same code."""
    order = np.argsort(codes)
    ordered = codes[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    out = np.empty_like(doc)
    out[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.r_[starts, len(codes)]))
    return out


def _count_anchors(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        doc, first, _, anchors = _hashed_windows(piece, window)
        if len(doc):
            found, n = np.unique(anchors[_run_starts(doc, first, anchors)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])


def common_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Sorted anchors that hold more rows than one task should group."""
    total = Observation()
    counts = texts.mapInArrow(lambda batches: _count_anchors(batches, window), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    large = materialize(texts.sparkSession, counts.observe(total, F.sum("n").alias("n")).where(F.col("n") > COMMON_ROWS), "common_anchors")
    least = (total.get["n"] or 0) / MAX_COMMON
    found = large.where(F.col("n") > least).select("anchor").toPandas()["anchor"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _window_rows(batches: Iterable[pa.RecordBatch], window: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows to compare, and (without hashes) runs known to repeat a smaller doc_id of the piece."""
    for piece in pieces(batches):
        doc, first, hashes, anchors = _hashed_windows(piece, window)
        if not len(doc):
            continue
        known = _least_doc(hashes, doc) < doc
        if len(common):
            alone = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors
            anchors = np.where(alone, hashes, anchors)
        keys = np.where(known, mix(doc.view(np.uint64)), anchors)
        starts = _run_starts(doc, first, keys, known)
        n = np.diff(np.r_[starts, len(doc)])
        sent = np.r_[0, np.cumsum(np.where(known[starts], 0, n))]
        hashes = hashes[~known]
        cuts = [0, *(np.flatnonzero(np.diff(sent[1:] // MAX_BATCH)) + 1).tolist(), len(starts)]
        for a, b in zip(cuts, cuts[1:]):
            rows = starts[a:b]
            ends = ((sent[a : b + 1] - sent[a]) * HASH_BYTES).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(hashes[sent[a] : sent[b]])])
            columns = [pa.array(keys[rows].view(np.int64)), pa.array(doc[rows]), pa.array(first[rows].astype(np.int32)), pa.array(n[a:b].astype(np.int32)), packed]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "first", "n", "hashes"])


def _repeated_spans(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for group in whole_keys(batches):
        keys, doc, first, n = (group.column(c).to_numpy() for c in ("key", "doc_id", "first", "n"))
        hashes = group.column("hashes").combine_chunks()
        known = np.asarray(pa.compute.binary_length(hashes)) == 0
        same = np.r_[False, keys[1:] == keys[:-1]]
        shared = ~known & (same | np.r_[same[1:], False])
        spans = [(doc[known], first[known], first[known] + n[known] - 1 + window)]
        if shared.any():
            packed = np.frombuffer(b"".join(hashes.filter(pa.array(shared)).to_pylist()), np.uint64)
            counts = n[shared]
            codes = mix(np.repeat(keys[shared].view(np.uint64), counts) ^ mix(packed))
            docs, firsts = np.repeat(doc[shared], counts), np.repeat(first[shared], counts) + ragged_positions(counts)
            gone = _least_doc(codes, docs) < docs
            docs, firsts = docs[gone], firsts[gone]
            starts = _run_starts(docs, firsts)
            if len(starts):
                spans.append((docs[starts], firsts[starts], firsts[np.r_[starts[1:], len(docs)] - 1] + window))
        doc, first, end = (np.concatenate(x) for x in zip(*spans))
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc_id", "first", "end"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans (doc_id, first, end) that repeat a window of a smaller doc_id; spans may overlap."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    common = docs.sparkSession.sparkContext.broadcast(common_anchors(texts, window))
    rows = texts.mapInArrow(lambda batches: _window_rows(batches, window, common.value), _ROWS)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: _repeated_spans(batches, window), _SPANS)


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words in ``spans`` and the white space that follows them."""
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : starts[first]])
        at = starts[end] if end < len(starts) else len(text)
    kept.append(text[at:])
    return b"".join(kept) if spans[-1][1] < len(starts) else b"".join(kept).rstrip(b" \t\n\v\f\r")


def _without_spans(batches: Iterable[pa.RecordBatch], text_column: str, spans_column: str) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, text_column):
        column = piece.column(text_column)
        data, offsets = utf8(column)
        words = split_words(data, offsets)
        removed = np.zeros(piece.num_rows, dtype=np.int64)
        changed = np.flatnonzero(piece.column(spans_column).is_valid())
        texts = []
        for row in changed:
            a, b = words.bounds[row], words.bounds[row + 1]
            starts = words.starts[a:b] - offsets[row]
            spans = _merged(piece.column(spans_column)[row].as_py())
            removed[row] = sum(end - first for first, end in spans)
            texts.append(_cut(data[offsets[row] : offsets[row + 1]].tobytes(), starts, starts + words.lengths[a:b], spans).decode())
        if len(changed):
            mask = np.zeros(piece.num_rows, dtype=bool)
            mask[changed] = True
            column = pa.compute.replace_with_mask(column, pa.array(mask), pa.array(texts, column.type))
        columns = {name: piece.column(name) for name in piece.schema.names if name != spans_column} | {text_column: column}
        columns |= {"n_words": pa.array(words.per_text.astype(np.int64)), "n_removed": pa.array(removed)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without passages of ``window`` or more words that a smaller doc_id contains.

    Returns every input row with its columns, ``text`` shortened, and two more:
    ``n_words`` (before) and ``n_removed``; input columns of these names are
    replaced. White space between kept words stays as it was. A null text stays
    null with 0 words; a row without doc_id is returned unchanged; a passage
    repeated only within one document stays. ``doc_id`` must identify a text:
    rows repeated under one doc_id are treated alike. An empty table gives an
    empty table.
    """
    docs = docs.select(*[docs[name] for name in without(docs.columns, "n_words", "n_removed")])
    spans_column, span_of = free_name("spans", docs.columns), free_name("span_doc_id", docs.columns)
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias(spans_column))
    joined = docs.join(spans.withColumnRenamed("doc_id", span_of).hint("shuffle_hash"), docs["doc_id"] == F.col(span_of), "left").drop(span_of)
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(lambda batches: _without_spans(batches, "text", spans_column), schema)


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
