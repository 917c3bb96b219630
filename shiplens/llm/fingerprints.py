"""Document fingerprints that stay close when a text is edited.

Byte triplets are hashed into a fixed number of buckets. The three bytes lie a
few places apart, so the counts tell more of what a text says than of which
letters its language likes to join. The fingerprint holds, in hex, the text's
length on a logarithmic scale and the quartile in which each bucket's count
falls. Two fingerprints are compared by the sum of their quartile and length
differences, which is bounded, so the likeness runs from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.llm.columns import without
from shiplens.llm.text_arrays import pieces, utf8

BUCKETS = 512
#: Places of a triplet's bytes.
SECOND, THIRD = 4, 9
#: Texts whose lengths differ by this factor are one step apart on the length scale.
LENGTH_STEP = 1.1
#: The length counts no more than this many quartile steps.
MAX_LENGTH_STEPS = 64
_TRIPLET_FACTOR = np.uint32(0x9E3779B1)


def digests(column: pa.Array) -> list[str]:
    """The fingerprint of each text (null: as an empty text)."""
    data, offsets = utf8(column)
    sizes = np.diff(offsets)
    counts = np.zeros(len(column) * BUCKETS, dtype=np.int64)
    if len(data) > THIRD:
        wide = data.astype(np.uint32)
        triplets = ((wide[:-THIRD] << 16 | wide[SECOND : SECOND - THIRD] << 8 | wide[THIRD:]) * _TRIPLET_FACTOR) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        text = np.repeat(np.arange(len(column)), sizes)
        inside = text[:-THIRD] == text[THIRD:]
        counts = np.bincount((text[:-THIRD] * BUCKETS + triplets)[inside], minlength=len(counts))
    short = np.repeat((sizes <= THIRD) & (sizes > 0), sizes)
    if short.any():
        # Too short for a triplet: neighbouring bytes count instead, with zeros after the last.
        ends = np.repeat(offsets[1:], sizes)[short]
        at, codes = np.flatnonzero(short), np.zeros(np.count_nonzero(short), dtype=np.uint32)
        for step in range(3):
            codes = codes << np.uint32(8) | np.where(at + step < ends, data[np.minimum(at + step, len(data) - 1)], 0).astype(np.uint32)
        triplets = codes * _TRIPLET_FACTOR >> np.uint32(32 - BUCKETS.bit_length() + 1)
        counts = counts + np.bincount(np.repeat(np.arange(len(column)), sizes)[short] * BUCKETS + triplets, minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2).astype(np.uint8)
    packed = codes[:, ::4] | codes[:, 1::4] << 2 | codes[:, 2::4] << 4 | codes[:, 3::4] << 6
    length = np.minimum(255, np.round(np.log1p(sizes) / np.log(LENGTH_STEP))).astype(np.uint8)
    return [row.tobytes().hex() for row in np.c_[length, packed]]


def _with_digests(batches: Iterable[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces([batch], next(iter(columns))):
            out = {name: piece.column(name) for name in piece.schema.names}
            out |= {new: pa.array(digests(piece.column(text)), pa.string()) for text, new in columns.items()}
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column under the name that ``columns`` gives it.

    Every row is returned; columns of the new names are replaced. A null text
    counts as empty. Equal texts have equal fingerprints. An empty table gives an
    empty table.
    """
    docs = docs.select(*[docs[name] for name in without(docs.columns, *columns.values())])
    schema = docs.withColumns({name: F.lit("") for name in columns.values()}).schema
    return docs.mapInArrow(lambda batches: _with_digests(batches, columns), schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal); null where one is null."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        known = (left.notna() & right.notna()).to_numpy()
        out = np.full(len(left), np.nan)
        if known.any():
            x, y = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(known.sum(), -1).astype(np.int16) for s in (left, right))
            apart = np.minimum(np.abs(x[:, 0] - y[:, 0]), MAX_LENGTH_STEPS)
            for shift in (0, 2, 4, 6):
                apart = apart + np.abs((x[:, 1:] >> shift & 3) - (y[:, 1:] >> shift & 3)).sum(axis=1)
            out[known] = 1 - apart / (3 * BUCKETS + MAX_LENGTH_STEPS)
        return pd.Series(out)

    return F.nanvl(F.pandas_udf(compare, "double")(a, b), F.lit(None).cast("double"))
