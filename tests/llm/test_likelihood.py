"""Language-model scores against plain counts, all segmentations of a word,
and how well they tell texts like the training texts from others."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from rentlane.llm import likelihood
from rentlane.llm.lattice import Pieces, expected_uses, log_weights


def segmentations(word, weights):
    """Every way to cut a word into known pieces."""
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        if word[:i] in weights:
            for rest in segmentations(word[i:], weights):
                yield [word[:i], *rest]


def test_all_segmentations_count():
    pick = random.Random(1)
    names = sorted({bytes(pick.choices(b"abc", k=pick.randint(1, 4))) for _ in range(40)} | {b"a", b"b", b"c"})
    weights = {n: pick.random() for n in names}
    words = [bytes(pick.choices(b"abc", k=pick.randint(1, 9))) for _ in range(60)] + [b"d", b"ad", b"", b"a"]
    logs = np.log([weights[n] for n in names])
    uses = Counter()
    for word, got in zip(words, log_weights(words, Pieces(names), logs)):
        ways = list(segmentations(word, weights))
        total = sum(math.prod(weights[p] for p in way) for way in ways)
        assert math.exp(got) == pytest.approx(total)
        for way in ways:
            for p in way:
                uses[p] += math.prod(weights[q] for q in way) / total
    assert expected_uses(words, Pieces(names), logs) == pytest.approx([uses[n] for n in names])


def test_word_probabilities_sum_to_one():
    """Over all words of two letters a vocabulary can build, with the rest
    in longer words: the model's total never exceeds 1."""
    names = [b" a", b" b", b" ", b"a", b"b", b"ab"]
    model = likelihood._normalised(names, Pieces(names), np.array([3.0, 1, 1, 2, 2, 1]), 4)
    words = [b""]
    total = 0.0
    for _ in range(12):
        words = [w + x for w in words for x in (b"a", b"b")]
        total += np.exp(model.log_probability(words)).sum()
    # A space alone is the one word without letters.
    total += math.exp(model.log_probability([b""])[0])
    assert 0.98 < total <= 1 + 1e-9


def made_up_texts():
    pick = random.Random(2)
    syllables = ["ba", "ko", "ri", "ten", "MU", "sé", "lo"]
    words = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 80))) for _ in range(300)]
    return [*texts, *texts[:9], None, "", " \n ", "x" * 3000, "東京 \x00 ba", "ko " * 4000, "ba ba"]


def test_scores(spark):
    rows = [*enumerate(made_up_texts()), (None, "ba ko")]
    docs = spark.createDataFrame([(i, t, 1, 0.5, "x") for i, t in rows], "doc_id long, text string, n long, p double, word string")
    got, *others = ({r.doc_id: r for r in likelihood.score_texts(docs.repartition(4), broadcast_words=most).collect()}
                    for most in (200_000, 50, 0))
    assert len(got) == len(rows)
    split = {i: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in rows}
    held = {i: i is not None and crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    c = Counter(w for i, s in split.items() if not held[i] for w in [*s, None])
    n, v = sum(c.values()), len(c)
    for i, words in split.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(words) + 1, n)
        assert r.n_known == sum(c[w] > 0 for w in [*words, None])
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in [*words, None]))
        assert math.isfinite(r.score) and r.score <= 0 and r.word_score <= 0
    assert len({(round(r.score, 6), round(r.word_score, 6)) for r in (got[0], got[300])}) == 1
    for other in others:  # the same result whichever words travel
        for i, r in got.items():
            assert tuple(other[i]) == pytest.approx(tuple(r), abs=1e-6)
    # The urn expects the second of two equal words.
    assert got[315].score > got[315].word_score


def test_new_words_of_known_pieces_beat_noise(spark):
    """Made-up syllables: words built from those of the training texts are
    likelier than letters in disorder."""
    texts = made_up_texts()
    train = [(i, t) for i, t in enumerate(texts) if crc32(str(i).encode()) % 10]
    free = [i for i in range(10_000, 10_200) if crc32(str(i).encode()) % 10 == 0][:2]
    rows = [*train, (free[0], "kobarikoten tentenlori"), (free[1], "ktbqrzkpten xtnvnltgi")]
    got = {r.doc_id: r.score for r in likelihood.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[free[0]] > got[free[1]] + 5


def test_no_texts_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert likelihood.score_texts(empty).count() == 0
    held = next(i for i in range(100) if crc32(str(i).encode()) % 10 == 0)
    row = likelihood.score_texts(spark.createDataFrame([(held, "some words")], "doc_id long, text string")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == 0 and row.score < 0
