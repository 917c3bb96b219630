"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords (runs of 2 to 4 bytes,
hashed), followed by a linear softmax over languages. The model is trained
here, by stochastic gradient descent on a bounded sample of labelled
documents. Part of the sample calibrates the scores and the score below which
a prediction is rejected.

The classifier only weighs the languages it knows against each other, so it can
be sure of a text in none of them. A text must therefore also be familiar: its
subwords must be about as usual in the predicted language as those of the
calibration texts. Short texts vary more by chance and get more leeway.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.llm.columns import without
from shiplens.llm.text_arrays import LOWER, pieces, utf8

SUBWORD_BUCKETS = 8192
SUBWORD_BYTES = (2, 3, 4)
DIMENSIONS = 16
#: Labelled documents of each language to learn from, about; the sample holds 16 KB for each.
SAMPLE_PER_LANGUAGE = 500
EPOCHS, BATCH, LEARNING_RATE, MOMENTUM = 30, 32, 2.0, 0.9
#: Every fifth sampled document calibrates instead of training.
CALIBRATE_EVERY = 5
#: Predictions at least this sure are never rejected for their score.
SURE = 0.5
#: Share of correct calibration texts that may lie below a limit, so that no single odd text sets it.
LOW_QUANTILE = 0.01
#: The limit of familiarity lies below the low quantile by this part of the quantile's distance from the median.
MARGIN = 0.5
#: Leeway for chance, in standard errors of a text's familiarity.
CHANCE_ERRORS = 2.0
#: Part of a language's subwords that is taken to be spread evenly, for those never seen.
UNSEEN_SHARE = 0.02
UNDETERMINED = "und"
#: Texts whose subwords are counted at once.
_TEXTS = 256


def subword_shares(column: pa.Array) -> np.ndarray:
    """Per text, the share of its subwords in each bucket (all zero where there are none)."""
    data, offsets = utf8(column)
    wide = LOWER[data].astype(np.uint32)
    text = np.repeat(np.arange(len(column)) * SUBWORD_BUCKETS, np.diff(offsets))
    counts = np.zeros(len(column) * SUBWORD_BUCKETS, dtype=np.int64)
    codes = wide
    for size in range(2, max(SUBWORD_BYTES) + 1):
        if len(data) < size:
            break
        codes = codes[:-1] << np.uint32(8) | wide[size - 1 :]
        if size in SUBWORD_BYTES:
            hashed = (codes ^ np.uint32(size * 0x01000193)) * np.uint32(0x9E3779B1) >> np.uint32(33 - SUBWORD_BUCKETS.bit_length())
            inside = text[: len(codes)] == text[size - 1 :]
            counts += np.bincount((text[: len(codes)] + hashed)[inside], minlength=len(counts))
    counts = counts.reshape(-1, SUBWORD_BUCKETS)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """What tells languages apart, and what each is like.

    ``weights`` holds each subword's pull towards each language: its embedding
    times the output layer. ``usual`` holds how much more usual each subword is
    in each language than by chance, in powers of 2. ``leeway``, divided by the
    root of a text's length in bytes, is what chance may take off its familiarity.
    """

    languages: list[str]
    weights: np.ndarray
    usual: np.ndarray
    leeway: float
    least_score: float = 0.0
    least_familiar: float = -np.inf

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its probability, per text."""
        chances = _softmax(shares @ self.weights)
        return chances.argmax(axis=1), chances.max(axis=1)

    def familiarity(self, shares: np.ndarray, best: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How usual the subwords of each text of ``sizes`` bytes are in its language ``best``, leeway included."""
        usual = (shares @ self.usual)[np.arange(len(best)), best]
        return usual + self.leeway / np.sqrt(np.maximum(sizes, 1))

    def accepts(self, shares: np.ndarray, best: np.ndarray, score: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (score >= self.least_score) & (self.familiarity(shares, best, sizes) >= self.least_familiar)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, sizes: np.ndarray, languages: list[str]) -> LanguageModel:
    rng = np.random.default_rng(11)
    held = np.arange(len(labels)) % CALIBRATE_EVERY == 0
    train = np.flatnonzero(~held) if (~held).any() else np.arange(len(labels))
    embeddings = rng.normal(0, 0.1, (SUBWORD_BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    speed = [np.zeros_like(embeddings), np.zeros_like(output)]
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(train)
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            x = shares[rows]
            mean = x @ embeddings
            error = _softmax(mean @ output)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            slopes = [x.T @ (error @ output.T), mean.T @ error]
            for weights, slope, moving in zip((embeddings, output), slopes, speed):
                moving *= MOMENTUM
                moving -= rate * (1 - MOMENTUM) * slope
                weights += moving
    weights = embeddings @ output
    calibration = np.flatnonzero(held)
    logits, truth = shares[calibration] @ weights, labels[calibration]
    scales = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(logits * s)[np.arange(len(truth)), truth] + 1e-9).mean() for s in scales]
    weights = (weights * scales[int(np.argmin(losses))]).astype(np.float32)
    typical = np.stack([shares[train][labels[train] == i].sum(axis=0) / max(1, np.count_nonzero(labels[train] == i)) for i in range(len(languages))], axis=1)
    usual = np.log2((1 - UNSEEN_SHARE) * typical * SUBWORD_BUCKETS + UNSEEN_SHARE).astype(np.float32)
    spread = np.sqrt(np.maximum(0, (typical * usual**2).sum(axis=0) - (typical * usual).sum(axis=0) ** 2))
    model = LanguageModel(languages, weights, usual, CHANCE_ERRORS * float(spread.mean()))
    best, score = model.predict(shares[calibration])
    right = best == truth
    if right.any():
        low, middle = np.quantile(model.familiarity(shares[calibration], best, sizes[calibration])[right], [LOW_QUANTILE, 0.5])
        model.least_familiar = float(low - MARGIN * (middle - low))
        model.least_score = min(float(np.quantile(score[right], LOW_QUANTILE)), SURE)
    return model


def _sampled_shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        for at in range(0, piece.num_rows, _TEXTS):
            part = piece.slice(at, _TEXTS)
            shares = [row.tobytes() for row in subword_shares(part.column("text")).astype(np.float16)]
            sizes = pa.compute.binary_length(part.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), sizes, pa.array(shares, pa.binary())], ["doc_id", "lang", "size", "shares"])


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit on about SAMPLE_PER_LANGUAGE documents of each ``lang``, picked by a hash of doc_id.

    Rows with a null text or label are not used; without any other, there is no model.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < F.element_at(shares, F.col("lang")))
    rows = sample.mapInArrow(_sampled_shares, "doc_id long, lang string, size long, shares binary").toPandas().sort_values(["doc_id", "lang"])
    if not len(rows):
        return None
    languages = sorted(rows["lang"].unique())
    matrix = np.frombuffer(b"".join(rows["shares"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    return fit(matrix, pd.Categorical(rows["lang"], languages).codes.astype(np.int64), rows["size"].to_numpy(), languages)


def _identified(batches: Iterable[pa.RecordBatch], model: LanguageModel | None, keep: list[str]) -> Iterator[pa.RecordBatch]:
    letter = regex.compile(r"\p{L}").search
    for piece in pieces(batches):
        for at in range(0, piece.num_rows, _TEXTS):
            part = piece.slice(at, _TEXTS)
            known = np.array([model is not None and bool(letter(text or "")) for text in part.column("text").to_pylist()])
            best, score, accepted = np.zeros(len(known), int), np.zeros(len(known)), known
            if model:
                shares, (_, offsets) = subword_shares(part.column("text")), utf8(part.column("text"))
                best, score = model.predict(shares)
                accepted = known & model.accepts(shares, best, score, np.diff(offsets))
            names = [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
            score = np.where(known, score, 0.0).astype(np.float64)
            out = {name: part.column(name) for name in keep} | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score), "accepted": pa.array(accepted)}
            yield pa.RecordBatch.from_arrays(list(out.values()), list(out))


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to the ``keep`` columns (default: all).

    Only the text decides. A null text, or one without a letter, is ``und`` with
    score 0 and not accepted; so is every text when there is no model. A text
    that is unlike its predicted language is not accepted either. Every row
    is returned; input columns named like a result are replaced.
    """
    keep = without(keep or docs.columns, "lang_pred", "score", "accepted")
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = source.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    return source.mapInArrow(lambda batches: _identified(batches, model, keep), schema)


def held_out() -> F.Column:
    """A quarter of all documents, by checksum of doc_id, from which nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
