"""Removal of long word sequences that occur more than once.

Texts are recompressed: in each round every run of one symbol becomes a new
symbol, then pairs of neighbours do, for which half of all symbols may only
come first and the others only second. A symbol's name is a hash of what it
stands for, so all tasks name alike without a shared dictionary. Away from
its ends a repeated sequence is therefore made of the same symbols wherever
it stands, and a shared symbol of a high level reveals it. All windows around
such symbols are then verified.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .common import mixed, restore_id, text_bytes, with_row_id
from .repeats import Anchors, covered, repeated_spans, single_out

#: Rounds of recompression. Symbols of the last stand for some 2.5 words each.
ROUNDS = 3
#: Odd factor of the rolling hash over words, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` word hashes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(FACTOR, len(words)), dtype=np.uint64)])
    return mixed((total[width:] - total[:-width]) * powers(INVERSE, len(words) - width + 1))


def shrink_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name each longest run of one symbol; returns names and where runs begin."""
    begin = np.flatnonzero(np.insert(names[1:] != names[:-1], 0, True))
    length = np.diff(np.append(begin, len(names))).astype(np.uint64)
    return np.where(length > 1, mixed(names[begin] + length * np.uint64(FACTOR)), names[begin]), begin


def shrink_pairs(names: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name each pair of a first-sided and a second-sided symbol.

    Returns names, where the new symbols begin, and which old symbols were
    second-sided.
    """
    second = (mixed(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joined = np.append(~second[:-1] & second[1:], False)
    begin = np.flatnonzero(~np.insert(joined[:-1], 0, False))
    after = names[np.minimum(begin + 1, len(names) - 1)]
    pair = mixed(mixed(names[begin]) * np.uint64(31) + after)
    return np.where(joined[begin], pair, names[begin]), begin, second


def smallest_between(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Index of the smallest name from ``low`` up to before ``high``; the
    ranges are not empty."""
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(names, kind="stable")] = np.arange(len(names))
    place = np.argsort(rank)
    span = high - low
    out = np.empty(len(low), np.int64)
    table, width = rank, 1
    while len(low):
        fits = (span >= width) & (span < 2 * width)
        out[fits] = np.minimum(table[low[fits]], table[high[fits] - width])
        if 2 * width > span.max():
            break
        table = np.minimum(table[:-width], table[width:])
        width *= 2
    return place[out]


def symbol_anchors(texts: list[bytes], width: int, crowded: np.ndarray) -> Anchors:
    """Each window of ``width`` words names a symbol that lies inside it, or
    all of its words if that symbol is ``crowded``.

    ``low`` and ``high`` bound the symbols that a window is sure to share with
    its copies: those next to its ends may join with words outside and are
    left out. Of the last round that leaves any, the smallest name is taken.
    """
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for s in split for w in s), np.uint64, int(sizes.sum()))
    counts = np.maximum(sizes - width + 1, 0)
    row = np.repeat(np.arange(len(texts)), counts)
    if not len(row):
        none = np.empty(0, np.int64)
        return Anchors(none, none, none, none.view(np.uint64), lambda chosen: [])
    start = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    at = start + (np.cumsum(sizes) - sizes)[row]

    names, place = words, np.arange(len(words))
    low, high = at, at + width
    key, anchor = np.empty(len(row), np.uint64), np.empty(len(row), np.int64)
    open_ = np.arange(len(row))  # windows that still have symbols of their own
    for turn in range(ROUNDS + 1):
        if turn:
            before = names
            names, begin = shrink_runs(before)
            run_of = np.cumsum(np.insert(before[1:] != before[:-1], 0, True)) - 1
            next_low, next_high = run_of[low] + 1, run_of[high - 1]
            place = place[begin]
            inside = next_low < next_high
            # Border symbols that may join with a neighbour outside are left out.
            before = names
            names, begin, second = shrink_pairs(before, turn)
            pair_of = np.zeros(len(before), np.int64)
            pair_of[begin] = 1
            pair_of = np.append(np.cumsum(pair_of) - 1, len(begin))
            next_low = next_low + second[np.minimum(next_low, len(before) - 1)]
            next_high = next_high - ~second[np.maximum(next_high - 1, 0)]
            inside &= next_low < next_high
            place = place[begin]
            stop = np.flatnonzero(~inside)
            settle = (old_names, old_place, low[stop], high[stop], open_[stop], turn - 1)
            low, high, open_ = pair_of[next_low[inside]], pair_of[next_high[inside] - 1] + 1, open_[inside]
        if turn == ROUNDS:
            _choose(key, anchor, names, place, low, high, open_, turn)
        if turn:
            _choose(key, anchor, *settle)
        old_names, old_place = names, place
        if not len(open_):
            break

    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    run = np.flatnonzero(new)
    run, alone = single_out(run, key[run], len(row), crowded)
    windows = np.diff(np.append(run, len(row)))
    first = at[run]
    name = key[run]
    if alone.any():
        # Not the hash itself, which is the window's content.
        name[alone] = mixed(window_hashes(words, width)[first[alone]] + np.uint64(1))

    def content(chosen: np.ndarray) -> list[bytes]:
        hashes = window_hashes(words, width).tobytes()
        return [hashes[8 * a:8 * b] for a, b in zip(first[chosen].tolist(), (first + windows)[chosen].tolist(), strict=True)]

    return Anchors(row[run], start[run], windows, name, content)


def _choose(key: np.ndarray, anchor: np.ndarray, names: np.ndarray, place: np.ndarray, low: np.ndarray,
            high: np.ndarray, windows: np.ndarray, level: int) -> None:
    """Set the anchors of some windows from their symbols of one level."""
    if len(windows):
        at = smallest_between(names, low, high)
        key[windows], anchor[windows] = mixed(names[at] + np.uint64(level)), place[at]


def repeated_in_block(key: np.ndarray, contents: list[bytes], windows: np.ndarray) -> np.ndarray:
    """Which windows occur again next to an equal symbol."""
    hashes = np.frombuffer(b"".join(contents), np.uint64) ^ np.repeat(key.view(np.uint64), windows)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def drop_repeated_phrases(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that lies in a run of ``width`` words which
    also begins anywhere else, in the same document or another.

    Words are runs of anything but ASCII white space, compared as they are;
    all runs are judged on the input. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``
    (the words left, joined by one space). A null or blank text has no words,
    repeated rows repeat each other, a missing id stays missing, other columns
    are ignored, and an empty table gives no rows.
    """
    rows = with_row_id(docs, id_col, text_col)
    found = repeated_spans(rows, lambda texts, crowded: symbol_anchors(texts, width, crowded),
                           lambda key, contents, windows, doc: repeated_in_block(key, contents, windows), width, False)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                kept = [words[i] for i in np.flatnonzero(~covered(spans, len(words)))] if spans else words
                left = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return restore_id(rows.join(found, "row_id", "left").mapInArrow(
        clean, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"))
