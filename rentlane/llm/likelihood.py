"""Language-model scores of texts from words and the pieces they are made of.

A word's probability is that of all its segmentations: the word as a whole, if
the training texts have it, and every way to build it from the pieces of an
existing subword vocabulary. The vocabulary's own ranking gives the pieces
their first weights; a few turns over the distinct training words, each
splitting a word's count among its segmentations, fit them to the corpus.
Pieces carry the share of probability that words seen once and twice suggest
for new words.

Texts tend to use their own words again. So a text's words come from an urn
that starts with the model's probabilities and gains a copy of each word drawn.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import NO_ID, chunks, id_and_text, restore_id, stored, text_bytes
from .frequent import frequent
from .labelled import remainder
from .lattice import Pieces, expected_uses, log_weights, runs

#: Stands for the end of a text among the words, none of which is empty.
END = b""
#: Turns of fitting the pieces' weights.
TURNS = 3
#: Most words whose probabilities go to every task.
BROADCAST_WORDS = 200_000
#: Bytes of text whose words a task holds at once.
CHUNK = 4_000_000
#: How many words the urn of a text starts with.
URN = 1000.0


def vocabulary(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece model and single bytes, with first weights.

    Such a model ranks its pieces by scores: logarithms in a unigram model,
    negated places in the order of merging in a BPE model, which are turned
    into weights by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    least = 1 / (1 + len(scores))
    ranks = all(s == int(s) for s in scores.values())
    return {bytes([b]): least for b in range(256)} | {p: max(1 / (1 - s) if ranks else math.exp(s), 1e-9) for p, s in scores.items()}


class PieceModel(NamedTuple):
    """Pieces with log weights under which the words' probabilities sum to 1."""

    pieces: Pieces
    weights: np.ndarray
    end: float

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        found = [log_weights([b" " + w for w in run], self.pieces, self.weights) + self.end for run in runs(words)]
        return np.concatenate([np.empty(0), *found])


def _normalised(names: list[bytes], pieces: Pieces, uses: np.ndarray, words: float) -> PieceModel:
    """Model in which pieces follow in proportion to their uses. One that opens
    a word begins with a space; after it comes another piece or the word's end."""
    uses = uses + 0.01
    opens = np.array([n[:1] == b" " for n in names])
    inside = uses[~opens].sum() + words
    return PieceModel(pieces, np.log(uses / np.where(opens, uses[opens].sum(), inside)), math.log(words / inside))


def fit_pieces(words: DataFrame, path: str, turns: int = TURNS) -> PieceModel:
    """Fit the vocabulary's weights to the distinct words of ``words``."""
    first = vocabulary(path)
    names = list(first)
    pieces, n_words = Pieces(names), max(words.count(), 1)
    weights = np.array(list(first.values()))
    model = _normalised(names, pieces, weights / weights.sum(), 1)
    for _ in range(turns):
        def expect(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(model.weights))
            for batch in batches:
                for run in runs(batch.column("word").to_pylist()):
                    uses += expected_uses([b" " + w for w in run], model.pieces, model.weights)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

        # One row per piece of the vocabulary.
        found = words.select("word").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.zeros(len(names))
        uses[found["piece"].to_numpy()] = found["uses"].to_numpy()
        model = _normalised(names, pieces, uses, n_words)
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, and the end of a text, occurs: ``word``, ``c`` (in
    training texts) and ``n`` (in all). Reads ``text`` and ``held_out``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_bytes(batch.column("text"))
            out = batch.column("held_out").to_pylist()
            for part in chunks(found, CHUNK):
                known, other = (Counter(chain.from_iterable(
                    [*t.lower().split(), END] for t, held in zip(found[part], out[part], strict=True) if held == side))
                    for side in (False, True))
                words = list(known | other)
                c = np.array([known[w] for w in words], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.binary()), pa.array(c), pa.array(c + np.array([other[w] for w in words], np.int64))],
                    ["word", "c", "n"])

    return (texts.select("text", "held_out").mapInArrow(count, "word binary, c long, n long")
            .groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n")))


def word_probabilities(counts: DataFrame, words: int, kinds: int, discount: float, model: PieceModel) -> DataFrame:
    """``counts`` with the log10 probability of each word among words, ``p``."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = model.log_probability(batch.column("word").to_pylist())
            if words:
                c = batch.column("c").to_numpy()
                with np.errstate(divide="ignore"):
                    whole = np.log(np.maximum(c - discount, 0) / words)
                built = np.logaddexp(whole, built + math.log(discount * kinds / words))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(built / math.log(10))], [*batch.schema.names, "p"])

    return counts.mapInArrow(look, "word binary, c long, n long, p double")


def score_texts(docs: DataFrame, folds: int = 10, held_out: int = 0, piece_file: str | None = None,
                urn: float = URN, id_col: str = "doc_id", text_col: str = "text",
                broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """Log10 probability of every text, learnt from those not held out.

    Tokens are words between white space, with A-Z in lower case, and an end.
    Rows whose id's CRC-32 modulo ``folds`` is ``held_out`` teach nothing.
    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens`` (their number in all),
    ``base_score`` (from single words' counts, 0.1 added to each),
    ``word_score`` (from the words' probabilities alone) and ``score`` (which
    expects texts to repeat their words; the higher ``urn``, the less).

    Null and empty texts are one end. A missing id is never held out and stays
    missing, repeated rows count each and stay, other columns are ignored, and
    an empty table gives no rows. Without training texts only the vocabulary's
    own ranking counts. Time grows with the length of texts, also of single
    words, but every text is read by one task.

    ``piece_file`` is a SentencePiece model, by default ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names. The ``broadcast_words`` most
    frequent words go to every task, others are joined.
    """
    path = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = id_and_text(docs, id_col, text_col).withColumn(
        "held_out", (F.col("doc_id") != NO_ID) & (remainder("doc_id", folds) == held_out))
    counts = stored(count_words(texts), "word-counts")
    trained, is_end = F.col("c") > 0, F.col("word") == F.lit(END)
    tokens, types, ends, once, twice = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count_if(trained), F.coalesce(F.sum(F.when(is_end, F.col("c"))), F.lit(0)),
        F.count_if(~is_end & (F.col("c") == 1)), F.count_if(~is_end & (F.col("c") == 2))).first()
    discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
    model = fit_pieces(counts.where(trained & ~is_end), path)
    words = stored(word_probabilities(counts.where(~is_end), tokens - ends, types - (ends > 0), discount, model), "words")

    add = 0.1
    least = math.log10(tokens + add * (types + 1))
    base = lambda c: math.log10(c + add) - least
    end = (ends + 0.5) / (tokens + 1)
    common = frequent(words, "n", broadcast_words)
    top = words.where(common).select("word", "c", "p").toArrow()
    top = docs.sparkSession.sparkContext.broadcast(
        ({w: i for i, w in enumerate(top["word"].to_pylist())}, top["c"].to_numpy(), top["p"].to_numpy()))
    sums = ["n_tokens", "n_known", "base_score", "word_score", "score"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, c, p = top.value
        for batch in batches:
            found = text_bytes(batch.column("text"))
            for part in chunks(found, CHUNK):
                split = [t.lower().split() for t in found[part]]
                size = np.array([len(s) for s in split], np.int64)
                text = np.repeat(np.arange(len(split)), size)
                word = np.fromiter((place.get(w, -1) for s in split for w in s), np.int64, len(text))
                rare: list[Counter] = [Counter() for _ in split]
                start = np.cumsum(size) - size
                for i, j in zip(text[word < 0].tolist(), np.flatnonzero(word < 0).tolist()):
                    rare[i][split[i][j - start[i]]] += 1
                text, word = text[word >= 0], word[word >= 0]
                order = np.lexsort((word, text))
                text, word = text[order], word[order]
                new = np.ones(len(word), bool)
                new[1:] = (np.diff(text) != 0) | (np.diff(word) != 0)
                earlier = np.arange(len(word)) - np.maximum.accumulate(np.where(new, np.arange(len(word)), 0))
                drawn = np.where(new, math.log10(urn) + p[word], np.log10(earlier + urn * 10 ** p[word]))
                total = lambda x: np.bincount(text, weights=x, minlength=len(split))
                held = np.append(0, np.cumsum(np.log10(urn + np.arange(size.max(initial=0)))))[size]
                alone = math.log10(end) + size * math.log10(1 - end)
                columns = [size + 1, total(c[word] > 0).astype(np.int64) + (ends > 0),
                           total(np.log10(c[word] + add) - least) + base(ends), total(p[word]) + alone, total(drawn) + alone - held]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x).slice(part.start, len(split)) for x in ("doc_id", "held_out")), *map(pa.array, columns),
                     pa.array([list(r) for r in rare], pa.list_(pa.binary())),
                     pa.array([list(r.values()) for r in rare], pa.list_(pa.int64()))],
                    ["doc_id", "held_out", *sums, "word", "times"])

    measured = stored(texts.mapInArrow(
        measure, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, word_score double, "
        "score double, word array<binary>, times array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")
    times, p = F.col("times"), F.col("p")
    again = F.aggregate(F.sequence(F.lit(1), times - 1), F.lit(0.0), lambda x, i: x + F.log10(i + urn * F.pow(F.lit(10.0), p)))
    others = (measured.select("row", F.explode(F.arrays_zip("word", "times")).alias("x")).select("row", "x.word", "x.times")
              .join(words.where(~common), "word").groupBy("row").agg(
                  F.sum(F.when(trained, times).otherwise(0)).alias("n_known"),
                  F.sum(times * (F.log10(F.col("c") + add) - least)).alias("base_score"), F.sum(times * p).alias("word_score"),
                  F.sum(math.log10(urn) + p + F.when(times > 1, again).otherwise(0.0)).alias("score")))
    both = lambda name: (measured[name] + F.coalesce(others[name], F.lit(0))).alias(name)
    return restore_id(measured.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        *map(both, sums[2:])))
