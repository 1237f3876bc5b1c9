"""Hard negatives: vectors of other labels that score nearly as high with an
anchor as its best ones of the same label.

What is sought are windows: the first few vectors of the wanted labels whose
score lies in a range. Each window starts with a threshold that few vectors
should reach, to judge by a sample; windows that don't fill are searched again
with a lower one.

A block of vectors keeps, for each dimension, a list of those that need it. A
vector's last dimensions are left out where their norm shows that they alone
can't reach half of any threshold. Scores add up over the lists; what the norms
of the left-out dimensions can't lift to the threshold is dropped, and only the
rest is finished. With the vectors in order of how many dimensions they need,
every list is a prefix of the block, and lists are worked through by matrix
products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Components are counted in steps of 1/256.
STEPS = 256
#: Whole numbers up to which components count; larger ones count as these.
#: Scores of up to 8,192 dimensions are then exact in double precision.
LARGEST = 1 << 20
#: Components of anchors that go to every task at once (8 bytes each).
ANCHOR_CELLS = 4_000_000
#: Scores that a task holds at once.
CELLS = 2_000_000
#: Dimensions whose lists are worked through together.
STRIP = 16
#: Vectors from which first thresholds are guessed.
SAMPLE = 2_000


class Anchors(NamedTuple):
    """Anchors with the order of dimensions, most spread first."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    order: np.ndarray


class Windows(NamedTuple):
    """Windows in order of their anchors. Each takes the first ``need`` scores
    from ``least`` to ``high``; none is below ``floor``. ``positive`` is the
    vector that set the range, if one did."""

    anchor: np.ndarray
    positive: np.ndarray
    high: np.ndarray
    floor: np.ndarray
    least: np.ndarray
    need: np.ndarray

    def pick(self, which: np.ndarray) -> Windows:
        return Windows(*(x[which] for x in self))


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The whole numbers from each ``first`` on, ``count`` of them."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def reaching(a: np.ndarray, y: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of ``a`` and ``y`` whose inner product is at least the
    ``least`` of the row of ``a``, with the product."""
    a_norm, dims = np.sqrt((a * a).sum(axis=1)), y.shape[1]
    # Norms of what follows each dimension, a little too large rather than too small.
    a_rest, y_rest = (np.sqrt(np.append(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], np.zeros((len(x), 1)), axis=1))
                      * (1 + 1e-9) for x in (a, y))
    lowest = (least / np.maximum(a_norm, 1e-9)).min(initial=np.inf)
    needed = (y_rest[:, :dims] >= max(lowest, 0) / 2).sum(axis=1)
    order = np.argsort(-needed, kind="stable")
    y, needed, y_rest = y[order], needed[order], y_rest[order]
    listed = np.where(np.arange(dims) < needed[:, None], y, 0)
    score = np.zeros((len(a), len(y)))
    for d in range(0, dims, STRIP):
        length = np.searchsorted(-needed, -d)
        score[:, :length] += a[:, d:d + STRIP] @ listed[:length, d:d + STRIP].T
    bound = score + a_rest[:, needed] * y_rest[np.arange(len(y)), needed]
    row, col = np.nonzero(bound >= least[:, None])
    left, found = y - listed, score[row, col]
    few = max(1, CELLS // max(dims, 1))
    for i in range(0, len(row), few):
        found[i:i + few] += np.einsum("ij,ij->i", a[row[i:i + few]], left[col[i:i + few]])
    high = found >= least[row]
    return row[high], order[col[high]], found[high]


def _first(hits: np.ndarray, need: np.ndarray) -> np.ndarray:
    """The first ``need`` of each window's hits, rows (window, score, id)."""
    hits = hits[np.lexsort((hits[:, 2], -hits[:, 1], hits[:, 0]))]
    start = np.searchsorted(hits[:, 0], hits[:, 0])
    return hits[np.arange(len(hits)) - start < need[hits[:, 0]]]


def _search(vectors: DataFrame, anchors: Anchors, windows: Windows, same: bool) -> DataFrame:
    """One scan for all windows: their best hits, and whether they are closed
    by them (full, or searched down to the floor)."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        first = np.searchsorted(windows.anchor, np.arange(len(anchors.id)))
        count = np.bincount(windows.anchor, minlength=len(anchors.id))
        asked = np.flatnonzero(count)
        least, best = windows.least.copy(), np.empty((0, 3), np.int64)
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
            y = pc.list_flatten(batch.column("vector")).to_numpy().reshape(len(ids), -1)[:, anchors.order].astype(float)
            each = max(1, CELLS // max(len(ids), 1))
            for i in range(0, len(asked), each):
                rows = asked[i:i + each]
                a, col, score = reaching(anchors.vector[rows], y, np.minimum.reduceat(least, first[rows]))
                a, score = rows[a], score.astype(np.int64)
                fits = ((labels[col] == anchors.label[a]) == same) & (ids[col] != anchors.id[a])
                a, col, score = a[fits], col[fits], score[fits]
                w, pair = _runs(first[a], count[a]), np.repeat(np.arange(len(a)), count[a])
                fits = (score[pair] >= least[w]) & (score[pair] <= windows.high[w])
                new = np.stack([w, score[pair], ids[col[pair]]], axis=1)[fits]
                best = _first(np.concatenate([best, new]), windows.need)
            # A full window only takes what is as good as its last hit.
            last = np.append(best[1:, 0] != best[:-1, 0], True)[:len(best)]
            full = last & (np.bincount(best[:, 0], minlength=len(least))[best[:, 0]] == windows.need[best[:, 0]])
            least[best[full, 0]] = best[full, 1]
        w = best[:, 0]
        columns = [w, anchors.id[windows.anchor[w]], windows.positive[w], windows.high[w].astype(np.int64), best[:, 2], best[:, 1],
                   windows.need[w], windows.least[w] <= windows.floor[w]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    names = ["window", "anchor_id", "positive_id", "positive_score", "id", "score", "need", "lowest"]
    hits = vectors.mapInArrow(scan, "window long, anchor_id long, positive_id long, positive_score long, "
                              "id long, score long, need long, lowest boolean")
    of_window = Window.partitionBy("window")
    return (hits.withColumn("rank", F.row_number().over(of_window.orderBy(F.desc("score"), "id"))).where("rank <= need")
            .withColumn("closed", F.col("lowest") | (F.count(F.lit(1)).over(of_window) == F.col("need"))).drop("need", "lowest"))


def fill(vectors: DataFrame, anchors: Anchors, windows: Windows, same: bool, sizes: np.ndarray,
         mean: np.ndarray, spread: np.ndarray) -> DataFrame:
    """Search until every window is full or can't be filled.

    ``sizes`` tells how many vectors have the labels that each window wants;
    ``mean`` and ``spread`` describe the scores of its anchor. Each turn lets in
    sixteen times as many vectors as the one before, by that guess.
    """
    normal, found, share = NormalDist(), [], 4.0
    above = np.array([0.5 * math.erfc(z / math.sqrt(2)) for z in ((windows.high - mean) / spread).tolist()])
    while len(windows.anchor):
        tail = above + share * windows.need / np.maximum(sizes, 1)
        guess = mean + spread * np.array([normal.inv_cdf(1 - max(t, 1e-15)) if t < 0.5 else -np.inf for t in tail.tolist()])
        windows = windows._replace(least=np.maximum(np.minimum(guess, windows.high), windows.floor))
        hits = stored(_search(vectors, anchors, windows, same), "window-hits")
        found.append(hits.where("closed").drop("closed", "window"))
        done = windows.least <= windows.floor
        done[hits.where("closed").select("window").distinct().toArrow()["window"].to_numpy()] = True
        windows, mean, spread, sizes, above = (
            windows.pick(~done), *(x[~done] for x in (mean, spread, sizes, above)))
        share *= 16
    return reduce(DataFrame.unionByName, found)


def _prepared(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Usable rows with components as whole numbers, all of one length."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = stored(vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector")), "vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0), longest)), 1, max(longest, 1)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   anchor_cells: int = ANCHOR_CELLS) -> DataFrame:
    """Vectors of other labels that are nearly as close to an anchor as its own.

    Components count in whole steps of 1/256, rounded down; a score is the
    inner product of those, and among equal scores the smaller id comes first.
    An anchor's positives are its first ``positives`` other rows of its label.
    For each, the negatives are the first ``negatives`` rows of other labels
    that score ``least_percent`` to 100 percent of the positive's score.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``is_anchor`` chooses the anchors by the columns of ``vectors``. Rows with a
    missing id, label or vector, or any missing or non-finite component, take
    no part. Shorter vectors count as if zeros followed. Rows alike in all
    columns but the id each take part; ids are expected to be unique. An empty
    table gives no rows.

    Anchors go to the workers in slices of ``anchor_cells`` components, each of
    which scans all vectors a few times.
    """
    spark = vectors.sparkSession
    marked = vectors.select(F.col(id_col), F.col(label_col), F.col(vector_col), is_anchor.alias("is_anchor"))
    rows = _prepared(marked, id_col, label_col, vector_col)
    chosen = marked.where("is_anchor").select(F.col(id_col).cast("long").alias("id"))
    # Of equal vectors with one label, no more than these can be among the first.
    most = max(positives + 1, negatives)
    copies = Window.partitionBy("vector", "label").orderBy("id")
    distinct = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most).drop("copy"), "distinct-vectors")
    sizes = stored(rows.groupBy("label").agg(F.count(F.lit(1)).alias("size")), "label-sizes")
    anchors = stored(rows.join(chosen, "id", "left_semi").join(sizes, "label"), "anchors")
    total, n_anchors = rows.count(), anchors.count()
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not n_anchors:
        return empty

    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"]
    sample = np.array(sample.to_pylist(), float)
    order = np.argsort(-(sample * sample).sum(axis=0), kind="stable")
    middle, around = sample.mean(axis=0), np.cov(sample.T, bias=True).reshape(sample.shape[1], -1)
    slices = -(-n_anchors * sample.shape[1] // anchor_cells)
    found = [empty]
    for i in range(slices):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).orderBy("id").toArrow()
        if not len(part):
            continue
        vector = np.array(part["vector"].to_pylist(), float)
        mean, spread = vector @ middle, np.sqrt(np.maximum(((vector @ around) * vector).sum(axis=1), 1))
        group = Anchors(part["id"].to_numpy(), part["label"].to_numpy(), vector[:, order], order)
        size = part["size"].to_numpy()
        own = np.flatnonzero(size > 1)
        limit = np.full(len(own), 2.0**62)
        closest = fill(distinct, group, Windows(own, np.zeros_like(own), limit, -limit, -limit, np.minimum(size[own] - 1, positives)),
                       True, size[own], mean[own], spread[own]) if len(own) else None
        if closest is None:
            continue
        # A few rows for each anchor of the slice.
        best = closest.where("score >= 0").select("anchor_id", "id", "score").orderBy("anchor_id", F.desc("score"), "id").toArrow()
        if not len(best):
            continue
        at, high = np.searchsorted(group.id, best["anchor_id"].to_numpy()), best["score"].to_numpy().astype(float)
        floor = np.ceil(high * least_percent / 100 - 1e-6)
        windows = Windows(at, best["id"].to_numpy(), high, floor, floor, np.full(len(at), negatives))
        found.append(fill(distinct, group, windows, False, total - size[at], mean[at], spread[at]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, found)
