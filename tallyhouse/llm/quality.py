"""A quality classifier: Naive Bayes features under a linear large-margin model.

A text's features say which n-grams occur in it, not how often.  Each is scaled by
the log of how much more common it is in good texts than in bad ones, and a linear
model with hinge loss is fitted to the scaled features by dual coordinate descent.
Margins become probabilities by a logistic curve fitted on texts set aside.

Two kinds of n-grams are used: runs of bytes, and runs of words each written as how
long ago the text had the same word, which show repetition whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import table_path
from .batches import text_bytes, text_runs
from .language import is_held_out, ngrams
from .shingles import words

FEATURE_BITS = 18
TRAINING_DOCS = 6000
LIKELY_GOOD = 0.3


def echoes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four words by how far back each word last occurred (powers of two, 0:
    not before), as codes, and the text of each."""
    word, text = words(*text_bytes(texts))
    key = word ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    back = np.zeros(len(word), np.uint32)
    gaps = order[same + 1] - order[same]
    back[order[same + 1]] = np.minimum(np.log2(gaps).astype(np.uint32) + 1, 15)
    n = max(0, len(word) - 3)
    codes = sum(back[i:i + n] << np.uint32(4 * i) for i in range(4)) if n else np.zeros(0, np.uint32)
    inside = text[:n] == text[len(text) - n:]
    return codes[inside], text[:n][inside]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after the other, and the offsets."""
    codes, starts = ngrams(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    spot = (codes * np.uint32(0x9E3779B1)) >> np.uint32(33 - FEATURE_BITS)  # lower half
    echo, text = echoes(texts)
    high = ((echo * np.uint32(0x85EBCA77)) >> np.uint32(33 - FEATURE_BITS)) | np.uint32(1 << FEATURE_BITS - 1)
    keys = np.concatenate([owner << np.uint64(32) | spot, text.astype(np.uint64) << np.uint64(32) | high])
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    edges = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32)
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), np.searchsorted(keys, edges)


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, width: int,
              cost: np.ndarray, rounds: int = 12, seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss, by dual coordinate descent.

    ``rows`` has the features of each example, ``values`` their values, ``y`` is 1 or
    -1, ``cost`` what an error on each example costs.
    """
    weights, bias, dual = np.zeros(width), 0.0, np.zeros(len(rows))
    curve = np.array([v @ v for v in values]) + 1 + 0.5 / cost
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            slope = y[i] * (weights[rows[i]] @ values[i] + bias) - 1 + 0.5 * dual[i] / cost[i]
            after = max(0.0, dual[i] - slope / curve[i])
            if after != dual[i]:
                step = (after - dual[i]) * y[i]
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = after
    return weights, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    # Smoothed outcomes keep the curve finite where margins separate perfectly.
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - aim) + 1e-3 * at
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return max(at[0], 0.0), at[1]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(self.weights[values], dtype=np.float64)])
        return np.diff(total[offsets]) / np.sqrt(np.maximum(np.diff(offsets), 1)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*features(texts)) + self.offset, -30, 30)))

    @classmethod
    def fit(cls, rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
        """Fit to the features of texts; with one class only, every score is alike."""
        width = 1 << FEATURE_BITS
        if good.all() or not good.any():
            return cls(np.zeros(width, np.float32), 0.0, 0.0, 2.0 if good.size and good.all() else -2.0 * good.size)
        aside = np.arange(len(rows)) % 5 == 0
        if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:
            aside[:] = False
        learn = np.flatnonzero(~aside)
        counts = [np.bincount(np.concatenate([rows[i] for i in learn if good[i] == side]), minlength=width) + 1.0
                  for side in (True, False)]
        ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
        values = [ratio[rows[i]] / np.sqrt(max(1, len(rows[i]))) for i in learn]
        share = good[learn].mean()
        weights, bias = fit_hinge([rows[i] for i in learn], values, np.where(good[learn], 1.0, -1.0), width,
                                  np.where(good[learn], 0.5 / share, 0.5 / (1 - share)))
        raw = cls((weights * ratio).astype(np.float32), bias, 1.0, 0.0)
        test = np.flatnonzero(aside) if aside.any() else learn
        offsets = np.concatenate([[0], np.cumsum([len(rows[i]) for i in test])])
        return cls(raw.weights, bias, *fit_curve(raw.margins(np.concatenate([rows[i] for i in test]), offsets),
                                                 good[test]))


def learn_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Learn from a sample of about ``training_docs`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad; others and null are ignored).
    The sample is drawn by a hash of ``doc_id``, so reruns agree; only its features
    go to the driver, which fits the model.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    rows = labels.count()
    if rows > training_docs:
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
        labels = labels.where(draw < int(1_000_000 * training_docs / rows))

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for run in text_runs(texts):
                found, at = features(run)
                yield pa.array([found[i:j].astype("<i4").tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())

    sample = (docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # bounded by training_docs
              .select("doc_id", "quality", packed("text").alias("features")).toArrow().sort_by("doc_id"))
    return QualityModel.fit([np.frombuffer(x, "<i4") for x in sample["features"].to_pylist()],
                            sample["quality"].to_numpy() == 1)


def quality(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good; null counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for run in text_runs(texts):
                yield pa.array(model.scores(run))

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from those that are not held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    learn = spark.read.parquet(table_path(folder, "labels")).where(~is_held_out(F.col("doc_id")))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        quality(F.col("text"), learn_quality(docs, learn)).alias("score"))
            .withColumn("predicted", (F.col("score") >= LIKELY_GOOD).cast("int")))
