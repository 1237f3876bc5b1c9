"""Quality of documents by the votes of similar labelled ones.

Texts are described by the share of each byte trigram, hashed into columns:
those of the text itself, and those of its outline, in which letters and
digits are reduced to their kind and a repeated word to a mark.
The strongest directions of a labelled sample (latent semantic analysis) give
every text a short vector. All labelled vectors go to every worker, each
document is compared with all of them by cosine in one matrix product per
block, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, restore_id, text_bytes
from .labelled import labelled_sample, remainder

#: Columns that trigrams are hashed into.
WIDTH = 2048
#: Documents that are compared with the labelled vectors at once.
BLOCK = 512
PIECE = 1 << 20


#: Reduces capitals, digits and other letters to one byte each.
OUTLINE = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if b > 127 or 97 <= b <= 122 else b for b in range(256))


@dataclass(frozen=True)
class Neighbours:
    """Labelled latent vectors of length one, and how to get there from trigrams."""

    scale: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int
    base: float


def trigram_shares(text: bytes) -> np.ndarray:
    """Root of each hashed trigram's share of a text; a vector of length one."""
    counts = np.zeros(WIDTH)
    words = text.split(b" ")
    text += b"\n" + b" ".join([b"=" if w == before else w.translate(OUTLINE) for w, before in zip(words, [b"", *words], strict=False)])
    for start in range(0, len(text) - 2, PIECE):
        b = np.frombuffer(text[start:start + PIECE + 2], np.uint8).astype(np.uint32)
        h = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(h >> np.uint32(21), minlength=WIDTH)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit_neighbours(shares: np.ndarray, labels: np.ndarray, latent: int, voters: int) -> Neighbours:
    """Weigh columns by rarity, keep the ``latent`` strongest directions."""
    scale = np.log((1 + len(shares)) / (1 + (shares > 0).sum(0))) + 1
    x = shares * scale
    _, v = np.linalg.eigh(x.T @ x)
    directions = v[:, -latent:].astype(np.float32)
    return Neighbours(scale.astype(np.float32), directions, unit(x @ directions).astype(np.float32),
                      labels.astype(np.float32), min(voters, len(labels)), float(labels.mean()))


def vote(model: Neighbours, shares: np.ndarray) -> np.ndarray:
    """Share of good labels among the nearest, weighted by similarity."""
    near = unit((shares * model.scale) @ model.directions).astype(np.float32) @ model.vectors.T
    top = np.argpartition(-near, model.voters - 1, axis=1)[:, :model.voters]
    weight = np.maximum(np.take_along_axis(near, top, 1), 0) ** 8
    total = weight.sum(1)
    return np.where(total > 0, (weight * model.labels[top]).sum(1) / np.maximum(total, 1e-12), model.base)


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, sample: int = 6000,
        latent: int = 64, voters: int = 15) -> Neighbours | None:
    """Describe at most ``sample`` labelled documents outside the held-out fold.

    One task finds the directions of the bounded sample. None without
    labelled rows.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trigram_shares(t).tobytes() for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["shares", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted((s, y) for b in batches for s, y in zip(b.column("shares").to_pylist(), b.column("label").to_pylist(), strict=True))
        if held:
            shares = np.frombuffer(b"".join(s for s, _ in held), np.float32).reshape(-1, WIDTH)
            m = fit_neighbours(shares, np.array([y for _, y in held]), latent, voters)
            yield pa.RecordBatch.from_pydict({k: [getattr(m, k).tobytes()] for k in ("scale", "directions", "vectors", "labels")}
                                             | {"voters": [m.voters], "base": [m.base]})

    rows = labelled_sample(docs, labels, "quality", folds, held_out, sample)
    found = (rows.mapInArrow(describe, "shares binary, label int").repartition(1)
             .mapInArrow(learn, "scale binary, directions binary, vectors binary, labels binary, voters long, base double").first())
    if found is None:
        return None
    table = lambda name, width: np.frombuffer(found[name], np.float32).reshape(-1, width)
    return Neighbours(table("scale", WIDTH)[0], table("directions", latent), table("vectors", latent),
                      table("labels", 1)[:, 0], found["voters"], found["base"])


def score(docs: DataFrame, model: Neighbours | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of every row.

    Null and empty texts have no trigrams, resemble nothing and get the
    sample's share of good labels; without a model every text gets one half. A missing id stays missing, repeated rows are scored
    alike, and other columns are ignored.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            scores = np.full(len(texts), 0.5)
            for start in range(0, len(texts) if model else 0, BLOCK):
                scores[start:start + BLOCK] = vote(model, np.stack([trigram_shares(t) for t in texts[start:start + BLOCK]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return restore_id(id_and_text(docs, id_col, text_col).mapInArrow(add, "doc_id long, score double"))


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document by its labelled neighbours.

    Returns ``doc_id``, ``held_out`` (the row's fold was kept out of
    learning; false for a missing id), ``score`` and ``predicted`` (1 at
    ``threshold`` or more).
    """
    scored = score(docs, fit(id_and_text(docs), labels))
    return scored.select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
