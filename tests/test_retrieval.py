"""Vector retrieval against NumPy brute force, and the answering rules."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentlane.operators import retrieval
from rentlane.plans import retrieval as jobs

from .conftest import data_dir


def _brute_force(folder, is_query):
    rows = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    corpus = [(r["vec_id"], np.array(r["embedding"], dtype="float64")) for r in rows
              if not is_query(r["vec_id"]) and r["embedding"] is not None]
    out = {}
    for r in rows:
        if not is_query(r["vec_id"]):
            continue
        if r["embedding"] is None:
            out[r["vec_id"]] = (None, None)
            continue
        q = np.array(r["embedding"], dtype="float64")
        best = min(((float(((q - v) ** 2).sum()), i) for i, v in corpus if len(v) == len(q)),
                   default=(None, None))
        out[r["vec_id"]] = (best[1], best[0])
    return out


def test_exact_search_matches_brute_force(spark):
    for name in ["odd", "sf0.01"]:
        folder = data_dir(name)
        got = {r.query_id: (r.neighbor_id, r.distance)
               for r in jobs.nearest_neighbor(spark, folder).collect()}
        want = _brute_force(folder, lambda i: i >= 45)
        assert set(got) == set(want)
        for k, (nid, d) in want.items():
            assert got[k][0] == nid
            if d is not None:
                assert abs(got[k][1] - d) <= 1e-9 * max(1.0, d)


def test_approximate_search_meets_recall_and_exact_distances(spark):
    folder = data_dir("sf0.1")
    got = {r.query_id: (r.neighbor_id, r.distance)
           for r in jobs.approx_nearest_neighbor(spark, folder).collect()}
    want = _brute_force(folder, lambda i: i % 10 == 0)
    rows = {r["vec_id"]: np.array(r["embedding"], dtype="float64")
            for r in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None}
    assert set(got) == {k for k in want if k in rows}
    hits = 0
    for k, (nid, d) in got.items():
        true_d = float(((rows[k] - rows[nid]) ** 2).sum())
        assert nid % 10 != 0
        assert abs(d - true_d) <= 1e-6 * max(1.0, true_d)
        assert d <= 2 * want[k][1] + 1e-6
        hits += abs(d - want[k][1]) <= 1e-6 * max(1.0, want[k][1])
    assert hits >= 0.95 * len(got)


def test_search_in_small_blocks_with_odd_vectors(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 8)) * 50
    vectors = (centers[rng.integers(6, size=900)] + rng.normal(size=(900, 8))).astype("float32")
    vectors[100:400] = vectors[100]  # a third of the corpus is one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 8), (1003, [None] + [0.0] * 7), (1004, [1.0])]
    corpus = spark.createDataFrame(rows[:800] + odd[:4], "id long, v array<float>")
    queries = spark.createDataFrame(rows[800:] + [(900, rows[100][1])] + odd, "id long, v array<float>")
    exact = vectors.astype("float64")
    for search in (retrieval.nearest_neighbor, retrieval.approx_nearest_neighbor):
        got = {r.query_id: (r.neighbor_id, r.distance) for r in search(queries, corpus, block_bytes=8000).collect()}
        assert len(got) == 106 and got[1001] == (1001, 0.0) and got[900][1] == 0.0
        assert all(got[i] == (None, None) for i in (1000, 1002, 1003, 1004))
        for i in range(800, 900):
            d = ((exact[i] - exact[:800]) ** 2).sum(axis=1)
            assert abs(got[i][1] - d.min()) <= 1e-9 * d.min()
            if search is retrieval.nearest_neighbor:
                assert got[i][0] == int(d.argmin())
        if search is retrieval.nearest_neighbor:
            assert got[900][0] == 100


def test_empty_corpus_gives_no_match(spark):
    q = spark.createDataFrame([(1, [1.0, 0.0])], "id long, v array<float>")
    empty = spark.createDataFrame([], "id long, v array<float>")
    row = retrieval.nearest_neighbor(q, empty).collect()[0]
    assert row.neighbor_id is None and row.distance is None


def test_ties_go_to_the_lower_id_and_lengths_must_agree(spark):
    q = spark.createDataFrame([(1, [0.0, 0.0])], "id long, v array<float>")
    corpus = spark.createDataFrame([(9, [1.0, 0.0]), (4, [0.0, 1.0]), (2, [0.0, 0.0, 0.0])],
                                   "id long, v array<float>")
    row = retrieval.nearest_neighbor(q, corpus).collect()[0]
    assert (row.neighbor_id, row.distance) == (4, 1.0)


def test_answers_do_not_depend_on_the_blocks_of_the_faq(spark, monkeypatch):
    # Made-up FAQ and chat messages for the test.
    kb = spark.createDataFrame([(i, "car pay" if i == 7 else "pay car", f"Answer {i}.") for i in range(12)],
                               "kb_id long, question string, answer string")
    msgs = spark.createDataFrame([(1, "s", "Pay, car!"), (2, "s", "car pay")], "message_id long, session_id string, message string") \
        .withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    monkeypatch.setattr(retrieval, "FAQ_BLOCK", 3)
    assert {r.message_id: r.kb_id for r in retrieval.answer_messages(msgs, kb).collect()} == {1: 0, 2: 7}


def test_answer_rules(spark):
    # Made-up FAQ and chat messages for the test.
    kb = spark.createDataFrame(
        [(0, "how do I pay by card", "Use the checkout page."),
         (1, "opening hours", ""), (3, "Help me cancel my booking please", "Open your profile."), (4, "hey there", "Hello."),
         (2, None, "orphan answer")], "kb_id long, question string, answer string")
    msgs = spark.createDataFrame(
        [(1, "s", None), (2, "s", ""), (3, "s", "Pay by CARD?"), (4, "s", "opening hours"),
         (5, "s", "zzz qqq"), (6, "s", "asdfgh"), (7, "s", "thanks 👍"), (8, "s", "Help me fix my bike please"),
         (9, "s", "how can I pay by card?"), (10, "s", "Help me cancel a booking please")], "message_id long, session_id string, message string") \
        .withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    got = {r.message_id: (r.outcome, r.kb_id, r.reply)
           for r in retrieval.answer_messages(msgs, kb).collect()}
    assert got[1][0] == "empty_message" and got[2][0] == "empty_message"
    assert got[3] == ("answered", 0, "Use the checkout page.")
    assert got[4][0] == "fallback" and got[4][1] == 1
    assert got[5][0] == "fallback"
    assert got[5][2] == retrieval.FALLBACK_REPLY
    assert [got[i][0] for i in (6, 7, 8, 9, 10)] == ["fallback", "fallback", "fallback", "answered", "answered"]


def test_hashing_vectors_are_unit_or_null(spark):
    df = spark.createDataFrame([("Hello, world!",), ("",), (None,), ("¿Qué tal? 你好",)], "t string")
    rows = retrieval.embed_texts(df, "t", 64).collect()
    norms = [None if r.embedding is None else float(np.linalg.norm(r.embedding)) for r in rows]
    assert norms[1] is None and norms[2] is None
    assert abs(norms[0] - 1) < 1e-5 and abs(norms[3] - 1) < 1e-5


def test_caller_encoder_runs_per_batch(spark):
    def encode(texts):
        return [[float(len(t)), 1.0] for t in texts]
    df = spark.createDataFrame([("ab",), ("abcd",), (None,)], "t string")
    enc = retrieval.pandas_encoder(encode, 2)
    got = [list(r.embedding) for r in retrieval.embed_texts(df, "t", encoder=enc).collect()]
    assert got == [[2.0, 1.0], [4.0, 1.0], [0.0, 1.0]]


def test_native_and_batched_hashing_agree(spark):
    # Made-up chat texts for the test.
    df = spark.createDataFrame([("Can I pay by card?",), ("hi hi hi",), ("",), (None,),
                                ("Quiero reservar un coche 🚗 mañana",)], "t string")
    rows = (retrieval.embed_texts(df, "t", 32)
            .withColumn("native", retrieval.hashing_vector("t", 32)).collect())
    for r in rows:
        if r.native is None:
            assert r.embedding is None
        else:
            assert np.allclose(np.array(r.native), np.array(r.embedding), atol=1e-6)
