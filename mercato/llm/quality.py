"""Quality rules for documents: fixed text statistics plus a calibrated model of labelled quality.

The model is a logistic regression over hashed n-grams: runs of three bytes and
single and paired words, each hashed into a fixed number of buckets. It is
fitted on a bounded sample of labelled rows; a second, one-dimensional
regression on rows held back from the first turns its margin into a
probability. All documents are then scored in Arrow batches.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that the model is fitted on, at most; a documented bound of memory, not of the scored data.
TRAINING_ROWS = 8192
BUCKETS = 1 << 15
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(size))))
    seen = Counter(windows) if len(set(windows)) < len(windows) else {}
    covered = end = 0
    for start, window in enumerate(windows if seen else ()):
        if seen[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(len(word.decode("utf-8", "replace")) for word in words) if not text.isascii() else sum(map(len, words)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _buckets(values: np.ndarray) -> np.ndarray:
    """Spread 32-bit values over the buckets (multiplicative hashing)."""
    return (values.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - int(math.log2(BUCKETS)))


def hashed_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's byte trigrams, and of its words and word pairs, with repeats."""
    raw = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    trigrams = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:] if len(raw) > 2 else raw[:0]
    words = np.array([zlib.crc32(word) for word in text.split()], dtype=np.uint32)
    pairs = words[:-1] * np.uint32(31) + words[1:]
    return _buckets(trigrams), _buckets(np.concatenate([words, pairs]))


@F.udf(VectorUDT())
def _vector(text):
    """Shares of the buckets: trigrams first, then words."""
    counts = [np.bincount(part, minlength=BUCKETS) / max(1, len(part)) for part in hashed_ngrams(
        (text or "").encode("utf-8", "replace"))]
    shares = np.concatenate(counts)
    found = np.flatnonzero(shares)
    return Vectors.sparse(2 * BUCKETS, found, shares[found])


@dataclass(frozen=True)
class QualityModel:
    """Weights per bucket, and the scale and shift that turn a margin into a probability."""

    weights: np.ndarray
    intercept: float
    scale: float
    shift: float

    def probability(self, text: bytes) -> float:
        trigrams, words = hashed_ngrams(text)
        margin = self.intercept
        margin += self.weights[:BUCKETS][trigrams].mean() if len(trigrams) else 0.0
        margin += self.weights[BUCKETS:][words].mean() if len(words) else 0.0
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.scale * margin + self.shift))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of up to ``rows`` labelled documents, chosen by a hash of their id; one row per id.

    Ids without a 0 or 1, or with both, are left out.
    """
    agreed = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(
        F.min("text").alias("text"))


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on up to ``rows`` labelled documents (1: good); None where the labels don't hold both classes."""
    sample = labelled_sample(docs, labels, "quality", rows).select(
        F.col("label").cast("double").alias("label"), _vector("text").alias("features"),
        (F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0).alias("held_back"),
    ).persist()
    try:
        classes = {(r.label, r.held_back) for r in sample.select("label", "held_back").distinct().collect()}
        if len({label for label, held_back in classes if not held_back}) < 2:
            return None
        fitted = LogisticRegression(regParam=0.01, maxIter=25).fit(sample.where("not held_back"))
        scale, shift = 1.0, 0.0
        if len({label for label, held_back in classes if held_back}) == 2:
            margin = F.udf(lambda raw: Vectors.dense([raw[1]]), VectorUDT())
            held = fitted.transform(sample.where("held_back")).select("label", margin("rawPrediction").alias("margin"))
            line = LogisticRegression(featuresCol="margin", regParam=0.001, maxIter=25).fit(held)
            scale, shift = float(line.coefficients[0]), float(line.intercept)
        return QualityModel(fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept), scale, shift)
    finally:
        sample.unpersist()


def quality(text: Column, model: QualityModel | None) -> Column:
    """Struct of the text statistics and ``probability`` of good quality (1 without a model)."""

    @F.arrow_udf(f"{STATISTICS}, probability double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
        columns = [pa.array(c, pa.int64()) for c in zip(*map(text_statistics, rows))] or [pa.array([], pa.int64())] * 5
        chances = pa.array([model.probability(row) if model else 1.0 for row in rows], pa.float64())
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        return pa.StructArray.from_arrays([*columns, chances], [*names, "probability"])

    return scored.asNondeterministic()(text)


def quality_rules(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """All rows and columns of ``docs`` plus the statistics, ``probability``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` % of them in repeated windows.
    ``kept``: not failed, and the model finds good quality at least as likely as ``min_probability``.
    Null texts count as empty and fail. Columns of these names in ``docs`` are replaced.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "probability"]
    scored = docs.drop(*own, "base_failed", "kept", "_quality").withColumn("_quality", quality(F.col("text"), model))
    return scored.select("*", "_quality.*").drop("_quality").withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("probability") >= min_probability))
