"""Secrets in texts: passwords, access keys and tokens.

Each rule is a regular expression. From its parts that every match must have,
a Boolean query over trigrams (runs of three bytes, in lower case) is derived.
A task indexes the texts it works on by the trigrams that any rule asks for,
intersects their postings, and runs a rule only over the texts that are left.
A rule without such parts runs over all texts. The index never misses a match:
it only tells where there can be none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.text_arrays import LOWER, pieces, utf8

#: Texts that a part of a pattern may stand for before it counts as open.
MOST_TEXTS = 64
#: Bytes whose trigrams are looked up at once.
_LOOKUP_BYTES = 1 << 22
_SPANS = "array<struct<kind: string, start: long, end: long>>"

#: All clauses must hold: of one of their alternatives, a text has every trigram.
Query = list[list[frozenset[int]]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches of ``pattern`` whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.any_case else 0)


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=12, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Widely documented token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("code_host_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _joined(left: set[str], right: set[str] | None) -> set[str] | None:
    if right is None or len(left) * len(right) > MOST_TEXTS:
        return None
    return {a + b for a in left for b in right}


def _texts(kind: int, value: object) -> set[str] | None:
    """All texts that one part of a pattern can stand for, or None if they are too many."""
    if kind is op.LITERAL:
        return {chr(value)}
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}
    if kind is op.IN:
        found: set[str] = set()
        for item, at in value:
            if item not in (op.LITERAL, op.RANGE) or item is op.RANGE and at[1] - at[0] >= MOST_TEXTS:
                return None
            found |= {chr(at)} if item is op.LITERAL else set(map(chr, range(at[0], at[1] + 1)))
        return found if len(found) <= 8 else None
    if kind is op.SUBPATTERN:
        return _sequence_texts(value[-1])
    if kind is op.BRANCH:
        branches = [_sequence_texts(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 8:
        once, so_far, found = _sequence_texts(value[2]), {""}, set()
        for times in range(value[1] + 1):
            found |= so_far if times >= value[0] else set()
            so_far = once and _joined(so_far, once)
            if not so_far:
                return found if times == value[1] else None
        return found
    return None


def _sequence_texts(parts: Iterable) -> set[str] | None:
    found: set[str] | None = {""}
    for part in parts:
        found = _joined(found, _texts(*part))
        if found is None:
            return None
    return found


def _trigrams(text: str) -> frozenset[int]:
    data = LOWER[np.frombuffer(text.encode(), np.uint8)].tolist()
    return frozenset(a << 16 | b << 8 | c for a, b, c in zip(data, data[1:], data[2:]))


def _clause(texts: set[str]) -> Query:
    """What a text must have to contain one of ``texts``; nothing if one of them is too short to tell."""
    needed = {_trigrams(text) for text in texts}
    if frozenset() in needed:
        return []
    return [[one for one in needed if not any(other < one for other in needed)]]


def _sequence_query(parts: Iterable) -> Query:
    query: Query = []
    before = {""}
    for kind, value in parts:
        texts = _texts(kind, value)
        longer = _joined(before, texts)
        if longer is not None:
            before = longer
            continue
        query += _clause(before)
        before = texts or {""}
        if texts is not None:
            continue
        if kind is op.SUBPATTERN:
            query += _sequence_query(value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            query += _sequence_query(value[2])
        elif kind is op.BRANCH:
            branches = [_sequence_query(branch) for branch in value[1]]
            if all(branches):
                query.append([one for branch in branches for one in branch[0]])
    return query + _clause(before)


def trigram_query(rule: Rule) -> Query:
    """The trigrams that every match of a rule has; no clauses if there are none."""
    return _sequence_query(parser.parse(rule.pattern, rule.flags))


def postings(column: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """The rows whose text has each of the trigrams that ``wanted`` marks."""
    data, offsets = utf8(column)
    codes, rows = [], []
    for at in range(0, max(len(data) - 2, 0), _LOOKUP_BYTES):
        wide = LOWER[data[at : at + _LOOKUP_BYTES + 2]].astype(np.uint32)
        found = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
        places = np.flatnonzero(wanted[found])
        row = np.searchsorted(offsets, places + at, side="right") - 1
        whole = places + at + 2 < offsets[row + 1]
        pairs = np.unique(found[places[whole]].astype(np.int64) << 32 | row[whole])
        codes.append(pairs >> 32)
        rows.append(pairs & 0xFFFFFFFF)
    if not codes:
        return {}
    pairs = np.unique(np.concatenate(codes) << 32 | np.concatenate(rows))
    found, starts = np.unique(pairs >> 32, return_index=True)
    return dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, starts[1:])))


def candidates(query: Query, index: dict[int, np.ndarray], rows: int) -> np.ndarray:
    """The rows that can hold a match."""
    none = np.zeros(0, dtype=np.int64)
    left = np.arange(rows)
    for clause in query:
        some = none
        for trigrams in clause:
            every = left
            for trigram in sorted(trigrams, key=lambda t: len(index.get(t, none))):
                every = np.intersect1d(every, index.get(trigram, none), assume_unique=True)
            some = np.union1d(some, every)
        left = some
    return left


def _scanned(batches: Iterable[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    queries = [trigram_query(rule) for rule in rules]
    patterns = [re.compile(rule.pattern, rule.flags) for rule in rules]
    wanted = np.zeros(1 << 24, dtype=bool)
    wanted[[t for query in queries for clause in query for one in clause for t in one]] = True
    for piece in pieces(batches):
        column = piece.column("text")
        index = postings(column, wanted)
        texts = column.to_pylist()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
            for row in candidates(query, index, len(texts)).tolist():
                for match in pattern.finditer(texts[row] or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        spans[row].append((match.start(), order, match.end()))
        found = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(row)] for row in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: ``doc_id`` and ``spans``, the secrets in its text by start and then in order of the rules.

    A span has a kind, a start and an end (exclusive) in characters. Matches of
    one rule don't overlap; those of several may. Every row is returned, with
    no spans for a null or empty text; repeated rows are each scanned, and an
    empty table gives an empty table.
    """
    source = docs.select("doc_id", "text")
    schema = source.select("doc_id").withColumn("spans", F.array().cast(_SPANS)).schema
    return source.mapInArrow(lambda batches: _scanned(batches, rules), schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each basic kind, a digest of these, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    basic = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
