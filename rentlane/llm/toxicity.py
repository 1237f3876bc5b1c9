"""Toxicity of documents: logistic regression over hashed word features.

Features are words, pairs of neighbouring words and pairs with one word
between, hashed into a fixed number of columns. FTRL-proximal learning gives
each column a rate of its own and sets most weights to exactly zero, so the
model that goes to the workers is a short list of columns and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, mixed, text_bytes
from .labelled import labelled_sample, remainder

#: Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class SparseModel:
    """Weights by column; all other columns weigh nothing."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        found = features(text, self.bits)
        place = np.minimum(np.searchsorted(self.columns, found), max(len(self.columns) - 1, 0))
        hit = np.unique(place[self.columns[place] == found]) if len(self.columns) else place[:0]
        return float(1 / (1 + np.exp(-(self.bias + self.weights[hit].sum()))))


def features(text: bytes, bits: int) -> np.ndarray:
    """Columns of a text's words, neighbouring pairs and skip-pairs, with repeats."""
    words = text.translate(WORD_BYTES).split()
    w = np.fromiter(map(crc32, words), np.uint64, len(words))
    w = w * np.uint64(0x9E3779B97F4A7C15)
    pair = w[:-1] * np.uint64(31) + w[1:]
    skip = w[:-2] * np.uint64(1009) + w[2:]
    return (mixed(np.concatenate([w, pair, skip])) >> np.uint64(64 - bits)).astype(np.int64)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, bits: int, alpha: float = 3.0, beta: float = 1.0,
             l1: float = 4.0, l2: float = 0.1, rounds: int = 4) -> SparseModel:
    """FTRL-proximal over rows of distinct columns, one row at a time.

    ``z`` and ``n`` hold each column's adjusted gradient sum and squared
    gradient sum. A weight stays zero until ``|z|`` passes ``l1``.
    """
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    bias = np.array([1 << bits])

    def weights(c: np.ndarray) -> np.ndarray:
        free = np.where(c == bias[0], 0.0, l1)  # the bias is not drawn to zero
        return np.where(np.abs(z[c]) <= free, 0.0,
                        (np.sign(z[c]) * free - z[c]) / ((beta + np.sqrt(n[c])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            c = np.concatenate([rows[i], bias])
            w = weights(c)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[c] += g - (np.sqrt(n[c] + g * g) - np.sqrt(n[c])) / alpha * w
            n[c] += g * g
    used = np.flatnonzero(np.abs(z[:-1]) > l1)
    return SparseModel(used, weights(used), float(weights(bias)[0]), bits)


def fit(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, sample: int = 20000,
        bits: int = 20) -> SparseModel:
    """Learn from at most ``sample`` labelled documents outside the held-out fold.

    Texts become columns where they lie; one task then learns from the
    bounded sample. Without labelled rows every text scores one half.
    """
    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(t, bits)).astype("<i4").tobytes() for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["columns", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(c, y) for b in batches for c, y in zip(b.column("columns").to_pylist(), b.column("label").to_pylist(), strict=True)]
        if held:
            held.sort()  # the order of arrival must not change the model
            m = fit_ftrl([np.frombuffer(c, "<i4").astype(np.int64) for c, _ in held], np.array([y for _, y in held]), bits)
            yield pa.RecordBatch.from_pydict({"columns": [m.columns.tolist()], "weights": [m.weights.tolist()], "bias": [m.bias]})

    rows = labelled_sample(docs, labels, "toxic", folds, held_out, sample)
    found = (rows.mapInArrow(columns, "columns binary, label int").repartition(1)
             .mapInArrow(learn, "columns array<long>, weights array<double>, bias double").first())
    if found is None:
        return SparseModel(np.empty(0, np.int64), np.empty(0), 0.0, bits)
    return SparseModel(np.array(found["columns"], np.int64), np.array(found["weights"]), found["bias"], bits)


def scorer(model: SparseModel):
    """A function of a text column: 0 to 1, higher means likelier toxic.

    Null and empty texts have no features and get the model's base rate. The
    order of words counts only within three words.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score((t or "").encode()) for t in texts], dtype=float)

    return score


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model fitted to ``labels``.

    Returns one row per input row: ``doc_id``, ``held_out`` (the row's fold
    was kept out of learning; false for a missing id), ``score`` and
    ``predicted`` (1 at ``threshold`` or more). Repeated rows are scored
    alike, other columns are ignored, and an empty table gives no rows.
    """
    scored = docs.select("doc_id", scorer(fit(id_and_text(docs), labels))("text").alias("score"))
    return scored.select("doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
