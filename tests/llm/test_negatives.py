"""Hard negatives against a plain ranking of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlane.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, score double"


def plain(rows, is_anchor, n_pos=5, n_neg=5):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = set()
    for a, (label, v) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for p, i, other in [s for s in scored if s[2] == label][:n_pos]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:n_neg]
            out |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


def made_up_vectors():
    """Clusters, copies (a third of all), odd components, small labels."""
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(6, 12))
    rows = [[i, (centres[i % 6] * 0.3 + pick.normal(size=12) * 0.2).tolist(), int(pick.integers(4))] for i in range(500)]
    rows += [[1000 + i, rows[3][1], i % 3] for i in range(260)]
    rows += [[2000, rows[1][1], 77], [2010, rows[1][1], 78], [2020, rows[2][1], 78], [2030, [0.0] * 12, 1], [2040, [-0.5] * 12, 2]]
    rows += [[2050, None, 1], [2060, [math.nan] * 12, 1], [2070, [None] + [0.1] * 11, 1], [2080, [math.inf] * 12, 1],
             [2090, rows[5][1], None], [2100, [0.4, -0.2], 1], [2110, [], 2], [None, rows[5][1], 1]]
    return rows


@pytest.mark.parametrize("cells", [4_000_000, 300])
def test_hard_negatives(spark, cells):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x", 1, 0.5) for r in rows], SCHEMA).repartition(5)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_cells=cells)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_pairs_that_reach_a_threshold():
    pick = np.random.default_rng(1)
    a, y = pick.integers(-99, 99, (30, 40)).astype(float), pick.integers(-99, 99, (200, 40)).astype(float)
    y[:, 10:] //= 8  # most of each vector lies in its first dimensions
    for least in (-np.inf, 0, 30_000, 90_000):
        row, col, score = negatives.reaching(a, y, np.full(30, float(least)))
        full = a @ y.T
        assert set(zip(row.tolist(), col.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(full >= least))))
        assert (full[row, col] == score).all()


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    lone = spark.createDataFrame([(10, [0.1], 1, "x", 1, 0.5), (11, [0.1], 2, "x", 1, 0.5)], SCHEMA)
    assert negatives.hard_negatives(lone, F.col("vec_id") % 10 == 0).count() == 0
