"""Words of many texts as flat numpy arrays, and hashes over them.

A word is a run of bytes other than space and the controls ``\\t \\n \\v \\f \\r``.
All texts of a batch lie in one byte array, so every step is a handful of
array operations however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 4 << 20
#: Bytes of words that are hashed at once; bounds the temporary arrays.
HASH_BLOCK = 1 << 20

WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)


@dataclass
class Words:
    """Byte span of every word; words of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``max_bytes`` together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_keys(batches: Iterable[pa.RecordBatch], column: str = "key") -> Iterator[pa.Table]:
    """Regroup batches sorted by a column so that no value of it is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(column)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = WORD_BYTE) -> Words:
    """Spans of the bytes that ``word_byte`` marks; no span crosses from one text into the next."""
    inside = word_byte[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[filled] = inside[filled]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ragged_positions(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of the given lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    if not len(out):
        return out
    powers = np.cumprod(np.full(int(words.lengths.max()), _BASE, dtype=np.uint64))
    block = np.cumsum(words.lengths) // HASH_BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(out)]
    for a, b in zip(cuts, cuts[1:]):
        lengths = words.lengths[a:b]
        at = ragged_positions(lengths)
        values = _BYTE_VALUES[data[np.repeat(words.starts[a:b], lengths) + at]] * powers[at]
        out[a:b] = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return mix(out)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` values, built from runs of doubling length."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    out, done, factor = None, 0, int(_BASE)
    block, size = values, 1
    while True:
        power = np.uint64(factor)
        if width & size:
            part = block[done : done + len(values) - width + 1]
            out = part if out is None else out * power + part
            done += size
        if done == width:
            return mix(out)
        block = block[:-size] * power + block[size:]
        size, factor = 2 * size, factor * factor % 2**64


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])
