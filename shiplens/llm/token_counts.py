"""Token counts of documents and of the sections inside them.

A document is encoded once as a whole. The vocabulary is byte-level and loses
nothing, so token lengths give each token's span in the text, and the spans are
joined to the spans of sections. A token that crosses a boundary goes to one
section by a stated rule, so the counts of all sections add up to the whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.text_arrays import pieces, ragged_positions
from shiplens.llm.vocabularies import default_vocabulary

#: The vocabulary's split pattern.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a token that crosses a boundary goes: to the section of its first
#: character, or to the one with most of its characters (of equals, the first).
RULES = ("first", "most")
#: Distinct pieces of text whose token count a task remembers before it starts anew.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoder_of(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_spans(text: str, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token; a character cut in two counts for both tokens."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    leads = (data & 0xC0) != 0x80
    begun = np.r_[0, np.cumsum(leads)]
    ends = np.cumsum(lengths[ids])
    starts = ends - lengths[ids]
    return begun[starts] - ~leads[starts], begun[ends]


def attribute(starts: np.ndarray, ends: np.ndarray, section_starts: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token (-1: none) and whether the token crosses a boundary. Sections are in order, without overlap."""
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_starts, ends, side="left") - 1
    inside = first <= last
    out = np.where(inside, first, -1)
    crossing = inside & (first < last)
    if rule == "most":
        for i in np.flatnonzero(crossing):
            over = np.arange(first[i], last[i] + 1)
            out[i] = over[np.argmax(np.minimum(ends[i], section_ends[over]) - np.maximum(starts[i], section_starts[over]))]
    return out, crossing


def _line_spans(text: str) -> list[tuple[int, int]]:
    """Lines with their line ends; a text without any is one line."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return list(zip([0, *ends[:-1].tolist()], ends.tolist()))


def _counted(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int], sections: str | None, rule: str) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(ranks)
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    for piece in pieces(batches):
        ids_out, at_out, tokens_out, crossing_out = [], [], [], []
        given = piece.column(sections).to_pylist() if sections else [None] * piece.num_rows
        for doc_id, text, spans in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), given):
            text = text or ""
            spans = _line_spans(text) if sections is None else sorted((s["start"], s["end"]) for s in spans or [])
            starts, ends = np.array(spans, dtype=np.int64).reshape(-1, 2).T
            ids = encoder.encode_to_numpy(text, disallowed_special=()).astype(np.int64) if text else np.zeros(0, np.int64)
            section, crossing = attribute(*token_spans(text, ids, lengths), starts, ends, rule) if text else (ids, ids.astype(bool))
            outside = int((section < 0).any())
            ids_out += [doc_id] * (len(spans) + outside)
            at_out += [*range(len(spans)), *[None] * outside]
            per_section = np.bincount(section % (len(spans) + 1), minlength=len(spans) + 1)
            tokens_out += per_section[: len(spans) + outside].tolist()
            crossing_out += np.bincount(section[crossing], minlength=len(spans)).tolist() + [0] * outside
        columns = [pa.array(ids_out, pa.int64()), pa.array(at_out, pa.int32()), pa.array(tokens_out, pa.int64()), pa.array(crossing_out, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "n_tokens", "n_crossing"])


def count_section_tokens(docs: DataFrame, vocabulary: str, sections: str | None = None, rule: str = "most") -> DataFrame:
    """Tokens of each section of each document: doc_id, section (from 0), n_tokens, n_crossing.

    ``sections`` names an array column of structs with ``start`` and ``end`` in
    characters, without overlap; by default every line is a section. Tokens
    outside all sections are counted under a null section, which is there only
    if it has any. ``n_crossing`` are the section's tokens that reach into
    another one. A null text counts as empty, and an empty text is one line
    without tokens. Repeated rows are each counted. An empty table gives an empty
    table.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    ranks = read_ranks(vocabulary)
    columns = ["doc_id", "text", *([sections] if sections else [])]
    return docs.select(*columns).mapInArrow(lambda batches: _counted(batches, ranks, sections, rule), "doc_id long, section int, n_tokens long, n_crossing long")


class _Numbers(dict):
    """Numbers parts of texts in the order in which they are first asked for."""

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        return number


class PartEncoder:
    """Encodes texts between single spaces, each part with the space before it, and remembers the parts.

    No token reaches over a single space from the left, so the ids are those of
    the whole text.
    """

    def __init__(self, encoder: tiktoken.Encoding):
        self.encode_one = encoder.encode_ordinary
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.counts = _Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        which, per_text, alone = [], [], []
        for text in texts:
            first, *rest = [text or ""] if not text or "  " in text else text.split(" ")
            alone.append(self.encode_one(first))
            which.append(-len(alone))
            which += map(self.numbers.__getitem__, rest)
            per_text.append(1 + len(rest))
        new = [self.encode_one(" " + part) for part in list(self.numbers)[len(self.counts) :]]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(new), np.int32)]
        self.counts = np.r_[self.counts, np.array([len(ids) for ids in new], dtype=np.int64)]
        # The first parts, which are not remembered, follow the others.
        known = np.r_[self.ids, np.fromiter(chain.from_iterable(alone), np.int32)]
        counts = np.r_[self.counts, np.array([len(ids) for ids in alone], dtype=np.int64)]
        at = np.array(which, dtype=np.int64)
        at = np.where(at < 0, len(self.counts) - 1 - at, at)
        sizes = counts[at]
        ids = known[np.repeat((np.cumsum(counts) - counts)[at], sizes) + ragged_positions(sizes)]
        return ids, np.diff(np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(per_text, dtype=np.int64)]])


class _Counts(dict):
    """Token count of a piece of text with the space before it."""

    def __init__(self, encoder: tiktoken.Encoding):
        super().__init__()
        self.encode = encoder.encode_ordinary

    def __missing__(self, part: str) -> int:
        self[part] = n = len(self.encode(" " + part))
        return n


def _lengths(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int], name: str) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(ranks)
    counts = _Counts(encoder)
    for piece in pieces(batches):
        out = []
        for text in piece.column("text").to_pylist():
            if not text or "  " in text:
                out.append(len(encoder.encode_ordinary(text or "")))
                continue
            # No token reaches over a single space from the left, so the parts between spaces count alone.
            first, *rest = text.split(" ")
            out.append(len(encoder.encode_ordinary(first)) + sum(map(counts.__getitem__, rest)))
        if len(counts) > REMEMBERED:
            counts.clear()
        columns = {c: piece.column(c) for c in piece.schema.names if c not in ("text", name)} | {name: pa.array(out, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def token_lengths(docs: DataFrame, vocabulary: str, name: str = "n_tokens") -> DataFrame:
    """Replace each document's ``text`` by its number of tokens (null: 0)."""
    ranks = read_ranks(vocabulary)
    schema = docs.drop("text", name).withColumn(name, F.lit(0).cast("long")).schema
    return docs.mapInArrow(lambda batches: _lengths(batches, ranks, name), schema)


def line_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_section_tokens(docs, vocabulary or default_vocabulary("byte_bpe_50k.tiktoken"))
