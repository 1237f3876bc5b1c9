"""Whole copies of earlier texts are set aside before the search for strings."""

from __future__ import annotations

import hashlib

import pytest

from rentlane.llm import substrings


@pytest.mark.parametrize("broadcast", [0, 100])
def test_copies_lose_everything_and_hide_nothing(spark, monkeypatch, broadcast):
    monkeypatch.setattr(substrings, "BROADCAST_TEXTS", broadcast)
    own = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(5, own("a")), (3, own("a")), (9, own("a")), (7, own("b") + own("a")), (1, "short"), (2, "short"), (4, None), (6, ""),
            (None, own("a")), (8, own("c")), (8, own("c"))]
    got = {}
    for r in substrings.drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)))
    size, nothing = len(own("a")), hashlib.sha256(b"").hexdigest()
    for i in (5, 9, None):
        assert got[i] == [(size, size, 1, nothing, b"")]
    assert got[3][0][1] == 0 and got[7][0][1] == size and got[7][0][4] == own("b").encode()
    assert got[1] == got[2] and got[1][0][1] == 0 and got[4] == got[6] == [(0, 0, 0, nothing, b"")]
    assert len(got[8]) == 2 and all(r[1] == 0 for r in got[8])  # rows that share an id don't count against each other
