"""Rows and keys whose hashes collide, forced here by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentlane.llm import common, exact

PASSAGE = " ".join(f"word{i}" for i in range(40))
# Made-up texts: a passage that two documents share, copies, and texts of their own.
ROWS = [(1, f"one {PASSAGE} end"), (2, f"{PASSAGE} of two"), (3, "three"), (4, "three "), (5, "own text"), (6, "x" * 90),
        (None, "without an id"), (7, None)]


@pytest.mark.parametrize("job", [exact.duplicate_groups,
                                 lambda docs: corpus_pipeline.drop_exact_duplicates(docs.sparkSession, docs, "")])
def test_documents_with_equal_hashes_stay_apart(spark, monkeypatch, job):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    result = lambda: sorted(map(str, job(docs).drop("row_id").collect()))
    want = result()
    for module in (common, corpus_pipeline):
        monkeypatch.setattr(module, "row_hash", lambda doc_id, text: F.lit(7).cast("long"))
    assert result() == want and len(want) >= len(ROWS) - 1


def _key_of(spread: int) -> int:
    """The key that ``common.mixed`` turns into ``spread``."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        spread = (spread ^ spread >> 33) * pow(factor, -1, 1 << 64) % (1 << 64)
    return spread ^ spread >> 33


def test_deleting_a_key_leaves_its_double_live(spark):
    # Both keys have one fingerprint and the same two buckets.
    first, second = (_key_of((5 << 32) + 7 + more) for more in (0, 1 << 20))
    assert common.mixed(np.array([first], np.uint64))[0] == (5 << 32) + 7
    as_long = lambda k: k - (1 << 64) if k >> 63 else k
    for turn in ([first, second], [second, first]):
        steps = [(as_long(k), exact.INSERT) for k in turn] + [(as_long(turn[0]), exact.DELETE), (as_long(turn[1]), exact.OFFER)]
        got = exact.suspected_repeats(spark.createDataFrame(steps, "key long, step int")).collect()
        assert [r.key for r in got] == [as_long(turn[1])]
