"""Token alignment against a plain search for linked tokens of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlane.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def sides():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    return a, b


def spans(tokens):
    end = 0
    for i, data in tokens:
        yield i, end, end + len(data)
        end += len(data)


def plain(text, a, b):
    """Links and groups of a text, or none where its bytes are not given back."""
    if not text:
        return None
    full = " " + text
    coded = a.encode(full, add_special_tokens=False)
    # The ids' own bytes, from the vocabulary's printable characters.
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain_bytes} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain_bytes)}
    at = [(i, bytes(byte[c] for c in t)) for i, t in zip(coded.ids, coded.tokens)]
    bt = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
          for i in b.encode(text)]
    if any(b"".join(t for _, t in side) != full.encode() for side in (at, bt)):
        return None
    at, bt = list(spans(at)), list(spans(bt))
    links, first = [], 0
    for i, start, end in at:
        while bt[first][2] <= start:
            first += 1
        k = first
        while k < len(bt) and bt[k][1] < end:
            links.append((i, bt[k][0]))
            k += 1
    cuts = sorted({e for _, _, e in at} & {e for _, _, e in bt})
    groups, ia, ib = [], 0, 0
    for cut in cuts:
        ga, gb = [], []
        while ia < len(at) and at[ia][2] <= cut:
            ga.append(str(at[ia][0]))
            ia += 1
        while ib < len(bt) and bt[ib][2] <= cut:
            gb.append(str(bt[ib][0]))
            ib += 1
        groups.append(",".join(ga) + "|" + ",".join(gb))
    return len(at), len(bt), links, groups


def texts():
    """Made-up texts of many scripts, blanks and marks."""
    pick = random.Random(5)
    parts = ["the", "of", "Straße", "naïve", "東京", "emoji 🎉", "<s>", "<|endoftext|>", "don't", "12345", "…", "x" * 30, "\x00", "\x1f"]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n  ", "\t", "\r\n", "　", " ", "\x85", "   \n "]
    made = ["".join(pick.choice(parts) + pick.choice(gaps) for _ in range(pick.randint(1, 80))) for _ in range(150)]
    return [*made, *made[:20], None, "", " ", "\n", "   ", "a", " a ", "low ▁ line", "▁", "<unk>", "the " * 5000, "ab" * 20_000]


@pytest.mark.parametrize("broadcast_pairs", [0, 100, 1_000_000])
def test_alignment(spark, sides, broadcast_pairs):
    rows = [*enumerate(texts()), (None, "the end")]
    known = {i: plain(t, *sides) for i, t in rows}
    counts = Counter(link for k in known.values() if k for link in k[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {}
    for i, k in known.items():
        if k is None:
            want[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, groups = k
        want[i] = (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                   sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    assert sum(k is None for k in known.values()) < 8
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n long, row long").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in alignment.align(docs, broadcast_pairs=broadcast_pairs).collect()}
    assert got == want


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_end_at_the_last_token():
    """Tokens that overlap like bricks form one group, however many."""
    a_end = np.append(np.arange(2, 2001, 2), 2001)
    b_end = np.arange(1, 2002, 2)
    a_last, b_last = alignment.last_of_group(a_end, b_end)
    assert set(a_last) == set(b_last) == {len(a_end) - 1}


def test_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x")], "doc_id long, text string")
    row = alignment.align(docs).first()
    assert row.n_groups > 0 and row.n_links >= max(row.n_a, row.n_b)


def test_each_text_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        reads.add(1)
        return f"text number {i}"

    assert alignment.align(spark.range(50).select(F.col("id").alias("doc_id"), text("id").alias("text"))).count() == 50
    assert reads.value == 50


def test_segments_begin_at_white_space():
    texts = ["one two  two", "", "a\xa0 b　 c é d\r e ", " f", "two"]
    ends, numbers, segments = alignment.segments_of(texts)
    assert ends.tolist() == [3, 3, 7, 8, 9]
    assert [segments[i] for i in numbers] == [" one", " two", "  two", " a\xa0 b　 c", " é", " d\r e", " ", "  f", " two"]
    assert len(segments) == 8


def test_only_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, alignment.align(docs).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
