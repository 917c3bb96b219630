"""Byte-pair encoding with word ends, and decoding, by batched numpy merges.

A vocabulary file is read once on the driver and sent to the tasks as arrays.
A task encodes the distinct words of many texts together: their symbols lie in
one flat array, the rank of every neighbouring pair is found by binary search
over sorted pair keys, and each round merges the lowest-ranked pair of every
word at once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.columns import without
from shiplens.llm.text_arrays import pieces, ragged_positions
from shiplens.llm.vocabularies import default_vocabulary

#: Distinct runs of text whose ids a task remembers before it starts anew.
REMEMBERED_RUNS = 400_000
_NO_PAIR = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable stand-in for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class WordBpe:
    """The arrays of a byte-level BPE vocabulary whose words end in a suffix."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab: dict[str, int] = dict(model["vocab"])
        suffix = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in definition["added_tokens"]}
        vocab |= self.specials
        self.tokens = [""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in letters], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], dtype=np.int64) for i in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = left * len(self.tokens) + right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        # A merge whose result takes part in a lower-ranked pair must be done one at a time.
        earliest = np.full(len(self.tokens), _NO_PAIR)
        np.minimum.at(earliest, left, np.arange(len(left)))
        np.minimum.at(earliest, right, np.arange(len(right)))
        self.one_by_one = earliest[self.merged] < np.arange(len(left))
        split = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = split
        self.special_pattern = "(" + "|".join(regex.escape(s) for s in self.specials) + ")"

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def split(self, text: str) -> list[str | int]:
        """Lower-cased runs between white space, and the ids of special tokens written out in the text."""
        if "<|" not in text:
            return _normal_runs(text)
        out: list[str | int] = []
        for part in regex.split(self.special_pattern, text):
            out += [self.specials[part]] if part in self.specials else _normal_runs(part)
        return out

    def encode_runs(self, runs: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all runs one after the other, and how many each has."""
        find = regex.compile(self.word_pattern).findall
        words = [[run] if isinstance(run, int) else find(run) for run in runs]
        ids, counts = self.encode_words([word for found in words for word in found])
        ends = np.r_[0, np.cumsum(counts)]
        return ids, np.diff(ends[np.r_[0, np.cumsum([len(found) for found in words], dtype=np.int64)]])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def encode_words(self, words: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each has; an id stands for itself."""
        encoded = [b"" if isinstance(word, int) else word.encode() for word in words]
        lengths = np.array([len(b) for b in encoded], dtype=np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        row = np.repeat(np.arange(len(words)), lengths)
        symbols = self.inner[data]
        last = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last] = self.final[data[last]]
        special = np.flatnonzero(lengths == 0)
        done = [(special, np.array([words[i] for i in special], dtype=np.int64))]

        ranks = np.full(len(symbols), _NO_PAIR)
        inside = np.flatnonzero(row[1:] == row[:-1])
        ranks[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            sizes = np.diff(np.r_[starts, len(row)])
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            over = least == _NO_PAIR
            if over.any():
                done.append((row[over], symbols[over]))
                row, symbols, ranks, least = (x[~over] for x in (row, symbols, ranks, least))
                if not len(row):
                    break
            at = np.flatnonzero(ranks == least)
            # Of overlapping pairs (a a a) every second one merges, from the left.
            runs = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            nth = ragged_positions(np.diff(np.r_[runs, len(at)]))
            first = np.r_[True, row[at[1:]] != row[at[:-1]]]
            at = at[np.where(self.one_by_one[ranks[at]], first, nth % 2 == 0)]
            symbols[at] = self.merged[ranks[at]]
            changed = np.zeros(len(row), dtype=bool)
            changed[at] = True
            changed[np.maximum(at - 1, 0)] = True
            kept = np.ones(len(row), dtype=bool)
            kept[at + 1] = False
            row, symbols, ranks, changed = (x[kept] for x in (row, symbols, ranks, changed))
            # The symbol before a merged one may itself have been merged away; then its new neighbour changes.
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            ranks[again] = _NO_PAIR
            again = again[again < len(row) - 1]
            again = again[row[again] == row[again + 1]]
            ranks[again] = self._rank(symbols[again], symbols[again + 1])
        row, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(row, kind="stable")], np.bincount(row, minlength=len(words))


def _normal_runs(text: str) -> list[str]:
    if not text.isascii():
        # Letters are lowered one by one, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    # split() also takes these four separators for white space; the vocabulary does not.
    return regex.findall(r"\S+", text.lower()) if regex.search("[\x1c-\x1f]", text) else text.lower().split()


class _Remembered(dict):
    """Numbers runs of text in the order in which they are first asked for."""

    def __missing__(self, run: str | int) -> int:
        self[run] = number = len(self)
        return number


def _encoded(batches: Iterable[pa.RecordBatch], bpe: WordBpe, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    numbers = _Remembered()
    flat, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in pieces(batches, text):
        if len(numbers) > REMEMBERED_RUNS:
            numbers, flat, counts = _Remembered(), flat[:0], counts[:0]
        which, per_text = [], []
        for value in piece.column(text).to_pylist():
            runs = bpe.split(value or "")
            per_text.append(len(runs))
            which += map(numbers.__getitem__, runs)
        new = list(numbers)[len(counts) :]
        if new:
            more, more_counts = bpe.encode_runs(new)
            flat, counts = np.r_[flat, more], np.r_[counts, more_counts]
        which = np.array(which, dtype=np.int64)
        sizes = counts[which]
        out = flat[np.repeat((np.cumsum(counts) - counts)[which], sizes) + ragged_positions(sizes)].astype("<u4")
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(per_text)].astype(np.int64)] * 4
        packed = pa.Array.from_buffers(pa.large_binary(), piece.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())
        columns = {name: piece.column(name) for name in piece.schema.names} | {ids: packed}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _decoded(batches: Iterable[pa.RecordBatch], tokens: list[str], ids: str, text: str) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, ids):
        texts = [" ".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in piece.column(ids).to_pylist()]
        columns = {name: piece.column(name) for name in piece.schema.names} | {text: pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of a text column as binary: little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a tokenizer definition on the driver. Special
    tokens written out in a text become their ids; none are added. A null or
    blank text has no ids. Every row is returned; a column named ``ids`` is replaced.
    An empty table gives an empty table. Letters are those of the installed
    Unicode tables.
    """
    bpe = WordBpe.from_file(vocabulary)
    docs = docs.select(*[docs[name] for name in without(docs.columns, ids)])
    schema = docs.withColumn(ids, F.lit(b"")).schema
    return docs.mapInArrow(lambda batches: _encoded(batches, bpe, text, ids), schema)


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids: the vocabulary's tokens joined by a space (null: empty)."""
    tokens = WordBpe.from_file(vocabulary).tokens
    encoded = encoded.select(*[encoded[name] for name in without(encoded.columns, text)])
    schema = encoded.withColumn(text, F.lit("")).schema
    return encoded.mapInArrow(lambda batches: _decoded(batches, tokens, ids, text), schema)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary or default_vocabulary("word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary).select("doc_id", "ids")
    decoded = decode_ids(encoded, vocabulary)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
