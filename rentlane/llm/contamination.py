"""Training documents that contain items of a benchmark.

The benchmark is indexed by word, with BM25 weights. Each document is cut
into overlapping passages, and each passage is a query that retrieves every
item with enough of its weight. Items lie in small blocks, and the most that
a word weighs in a block bounds what a passage can score there, so only few
blocks are scored exactly. Retrieved items are verified by their word
sequences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, restore_id, text_bytes

#: Items that share a row of upper bounds.
BLOCK_ITEMS = 4
#: Bytes of benchmark text that one index holds; more takes another pass.
INDEX_BYTES = 500_000
SENTENCE_END = re.compile(rb"(?<=[.!?])\s+")


def words_of(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def shingles(words: list[bytes], size: int) -> set[bytes]:
    """Runs of ``size`` words; a shorter text is one run."""
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def question_and_answer(text: bytes) -> tuple[bytes, bytes]:
    """An item's last sentence is its answer; a single one is all question."""
    parts = SENTENCE_END.split(text.strip())
    return (b" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (parts[0], b"")


@dataclass(frozen=True)
class ItemStatistics:
    """What scores depend on, over all non-empty items: how many have each
    word, how many there are, their mean and greatest number of words."""

    found: dict[bytes, int]
    count: int
    mean: float
    longest: int


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index whose weights are shares of each item's own score."""

    terms: dict[bytes, int]
    block_most: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]
    reach: int


def item_statistics(items: DataFrame, parts: list[str]) -> ItemStatistics:
    """Gather the statistics of a benchmark of any number of indexes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*(text_bytes(batch.column(c)) for c in parts), strict=True)
            words = [w for w in ([w for text in x for w in words_of(text)] for x in texts) if w]
            yield pa.RecordBatch.from_arrays([pa.array([list(set(w)) for w in words], pa.list_(pa.binary())),
                                              pa.array(list(map(len, words)), pa.int64())], ["words", "length"])

    rows = items.select(*parts).mapInArrow(split, "words array<binary>, length long")
    count, total, longest = rows.agg(F.count("length"), F.sum("length"), F.max("length")).first()
    found = rows.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    return ItemStatistics({bytes(r["word"]): r["count"] for r in found}, count, (total or 0) / max(count, 1), longest or 0)


def build_index(items: list[list[bytes]], known: ItemStatistics, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Index the words of non-empty items, which are some or all of the benchmark."""
    terms = {w: i for i, w in enumerate(sorted({w for x in items for w in x}))}
    block_most = np.zeros((len(terms), -(-len(items) // BLOCK_ITEMS)), np.float32)
    postings = []
    for i, words in enumerate(items):
        tf = Counter(words)
        at = np.array([terms[w] for w in tf])
        n = np.array(list(tf.values()), float)
        df = np.array([known.found[w] for w in tf], float)
        weight = np.log(1 + (known.count - df + 0.5) / (df + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / known.mean))
        weight = (weight / weight.sum()).astype(np.float32)
        postings.append((at, weight))
        block_most[at, i // BLOCK_ITEMS] = np.maximum(block_most[at, i // BLOCK_ITEMS], weight)
    return ItemIndex(terms, block_most, postings, known.longest)


def retrieve(index: ItemIndex, words: list[bytes], least: float) -> Iterator[tuple[int, int, float]]:
    """Passages (by first word) and the items that score ``least`` or more.

    Passages are twice as long as the longest item and start one such length
    apart, so each run of words as long as an item lies within one.
    """
    unknown = len(index.terms)
    ids = np.fromiter(map(index.terms.get, words, [unknown] * len(words)), np.int64, len(words))
    slack = 1e-5  # for sums in another order
    for start in range(0, max(1, len(words) - index.reach), index.reach):
        query = np.unique(ids[start:start + 2 * index.reach])
        query = query[query < unknown]
        for block in np.flatnonzero(index.block_most[query].sum(0) >= least - slack):
            for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.postings))):
                terms, weights = index.postings[item]
                score = float(weights[np.isin(terms, query)].sum())
                if score >= least - slack:
                    yield start, item, score


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, overlap: float = 0.8,
               shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer`` or
    ``text``, whose last sentence counts as the answer. A passage leaks an
    item when it has ``overlap`` of the item's word shingles and half of the
    answer's words. Returns one row per pair: ``doc_id``, ``item_id``,
    ``score`` (share of the item's BM25 weight found) and ``item_overlap``.
    Null and blank texts and items match nothing, rows that repeat an id
    count as one document, and an empty table on either side gives no rows.
    """
    parts = ["question", "answer"] if "question" in benchmark.columns else ["text"]
    items = benchmark.select("item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in parts))
    size = items.agg(F.sum(sum((F.octet_length(c) for c in parts), F.lit(0)))).first()[0] or 0
    passes = -(-size // INDEX_BYTES) or 1
    known = item_statistics(items, parts)
    rows = id_and_text(docs, id_col, text_col)
    schema = "doc_id long, item_id long, score double, item_overlap double"

    def search(block: DataFrame) -> DataFrame:
        ids, answers, texts = [], [], []
        for item_id, *text in block.collect():  # about INDEX_BYTES of text
            pair = [x.encode() for x in text] if len(text) == 2 else question_and_answer(text[0].encode())
            question, answer = map(words_of, pair)
            if question or answer:
                ids.append(item_id)
                answers.append(set(answer))
                texts.append(question + answer)
        index = build_index(texts, known) if texts else None
        runs = [shingles(t, shingle_words) for t in texts]

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: dict[tuple[int, int | None], tuple[float, float]] = {}
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), strict=True):
                    words = words_of(text)
                    for start, item, score in retrieve(index, words, least_score) if index else ():
                        passage = words[start:start + 2 * index.reach]
                        shared = len(runs[item] & (shingles(passage, min(shingle_words, len(texts[item]))))) / len(runs[item])
                        if shared >= overlap and 2 * len(answers[item].intersection(passage)) >= len(answers[item]):
                            key = (doc_id, ids[item])
                            found[key] = max(found.get(key, (0.0, 0.0)), (min(score, 1.0), shared))
                columns = list(zip(*((*k, *v) for k, v in found.items()), strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)],
                                                 ["doc_id", "item_id", "score", "item_overlap"])

        return rows.mapInArrow(match, schema)

    blocks = [items.where(F.pmod(F.xxhash64(*parts), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.unionByName, map(search, blocks))
    return restore_id(found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max("item_overlap").alias("item_overlap")))
