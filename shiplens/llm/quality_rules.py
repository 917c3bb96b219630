"""Quality rules for documents, and for the hosts they come from.

Rules on a document's own text catch most junk. A host whose documents mostly
fail is rejected as a whole, which also removes its junk that slips through.
Failure rates of small hosts say little, so each is pulled towards the rate of
all hosts by a beta prior that is estimated from the hosts themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.columns import free_name, without
from shiplens.llm.text_arrays import WORD_BYTE, hash_words, mix, pieces, rolling_hash, split_words, utf8
from shiplens.plans.workspace import materialize

MIN_WORDS = 10
#: Highest share of words, in percent, that may lie in repeated 5-word windows.
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Most symbols, in percent of the characters of words. Prose has next to none; link bars and garbled text have 5 or more.
MAX_SYMBOL_PERCENT = 5
#: Highest share of lines, in percent, that may repeat an earlier line. A short text with a heading at both ends has 33.
MAX_DUP_LINE_PERCENT = 40
#: A host goes when its estimated share of failing documents is above this.
MAX_HOST_FAILURE = 0.5
#: Host verdicts are broadcast up to this many hosts, and joined by shuffle beyond.
BROADCAST_HOSTS = 100_000

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Lines with words, which n_dup_lines is a part of.
_LINES = "judged_lines"
_VERDICTS = ["base_failed", "host_docs", "host_failure_rate", "kept"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LINE_BYTE = np.ones(256, dtype=bool)
_LINE_BYTE[ord("\n")] = False


def _seen(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags all but one of each text's equal hashes, and all of them."""
    codes = mix(hashes ^ mix(text.astype(np.uint64)))
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    further, anywhere = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    further[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return further, anywhere


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8(column)
    words = split_words(data, offsets)
    rows = np.arange(len(column))

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])

    lines = split_words(data, offsets, _LINE_BYTE)
    filled = np.searchsorted(words.starts, lines.starts + lines.lengths) > np.searchsorted(words.starts, lines.starts)
    repeated_line, _ = _seen(hash_words(data, lines), np.repeat(rows, lines.per_text))
    # A line without words is no repeat, and cannot equal a line with words.
    hashes = hash_words(data, words)
    text = np.repeat(rows, words.per_text)
    windows = rolling_hash(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(text[: len(windows)] == text[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, repeated = _seen(windows[at], text[at])
    cover = np.zeros(len(text) + 1, dtype=np.int64)
    cover[at[repeated]] += 1
    cover[at[repeated] + REPEAT_WINDOW] -= 1
    return {
        "n_words": words.per_text,
        "word_chars": total(WORD_BYTE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": total(_SYMBOL[data], offsets),
        "n_dup_lines": total(repeated_line & filled, lines.bounds),
        "n_repeat_words": total(np.cumsum(cover[:-1]) > 0, words.bounds),
        _LINES: total(filled, lines.bounds),
    }


def _measured(batches: Iterable[pa.RecordBatch], keep: list[str], lines: str) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        measures = {name: pa.array(values.astype(np.int64)) for name, values in _measure(piece.column("text")).items()}
        measures[lines] = measures.pop(_LINES)
        columns = {name: piece.column(name) for name in keep} | measures
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def text_measures(docs: DataFrame, keep: list[str], lines: str = _LINES) -> DataFrame:
    """The ``keep`` columns of each document and the MEASURES and ``lines`` of its text, all zero for a null text."""
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = source.select(*keep).withColumns({name: F.lit(0).cast("long") for name in [*MEASURES, lines]}).schema
    return source.mapInArrow(lambda batches: _measured(batches, keep, lines), schema)


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def text_failed(lines: str = _LINES) -> F.Column:
    """Whether the text is junk by any rule: too short, repetitive, full of symbols, or made of repeated lines."""
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")
    return base_failed() | symbols | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col(lines))


def host_verdicts(measured: DataFrame, host: str = "source", lines: str = _LINES) -> DataFrame:
    """Per host: documents, and the share that fails after shrinking to the rate of all hosts.

    The prior's mean is the failure rate of all documents. Its weight, in
    documents, follows from how much more host rates differ than chance
    explains: hosts that are all alike get a heavy prior.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(F.count("*").alias("host_docs"), F.sum(text_failed(lines).cast("long")).alias("failed"))
    hosts = materialize(measured.sparkSession, hosts, "host_failures")
    rate = hosts.agg(F.sum("failed").alias("f"), F.sum("host_docs").alias("n"), F.count("*").alias("k"), F.sum(F.col("failed") * F.col("failed") / F.col("host_docs")).alias("ff")).first()
    if not rate["n"]:
        return hosts.select(host, "host_docs", F.lit(0.0).alias("host_failure_rate"))
    mean = rate["f"] / rate["n"]
    chance = mean * (1 - mean)
    excess = rate["ff"] / rate["n"] - mean * mean - chance * rate["k"] / rate["n"]
    weight = min(1e6, max(1.0, chance / excess - 1)) if excess > 0 and chance > 0 else 1e6 if chance > 0 else 1.0
    return hosts.select(host, "host_docs", ((F.col("failed") + mean * weight) / (F.col("host_docs") + weight)).alias("host_failure_rate"))


def judge_documents(docs: DataFrame, host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Each document with its MEASURES, ``base_failed``, its host's figures and ``kept``.

    Returns every row with the ``keep`` columns (default: all); input columns
    named like a result are replaced. A null text has no words and fails. A
    document without host is judged by its own text alone. Repeated rows each
    count and are each returned; an empty table gives an empty table.
    ``base_failed`` covers length and repeated words only; ``kept`` and the
    hosts' figures follow from all rules.
    """
    keep = without(keep or docs.columns, *MEASURES, *_VERDICTS)
    lines = free_name(_LINES, docs.columns)
    hosts = host_verdicts(text_measures(docs, [host], lines), host, lines)
    hosts = hosts.withColumnRenamed(host, "judged_host_name")
    if hosts.count() <= BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    measured = text_measures(docs, list(dict.fromkeys([*keep, host])), lines)
    joined = measured.join(hosts, measured[host] == hosts["judged_host_name"], "left")
    kept = ~text_failed(lines) & (F.coalesce("host_failure_rate", F.lit(0.0)) <= MAX_HOST_FAILURE)
    return joined.select(*[measured[name] for name in keep], *MEASURES, base_failed().alias("base_failed"), "host_docs", "host_failure_rate", kept.alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document; ``source`` is the host."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
