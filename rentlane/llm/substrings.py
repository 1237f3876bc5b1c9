"""Removal of byte strings that documents with smaller ids have too.

Candidate strings are compared through a suffix array of each block. The
Burrows-Wheeler transform gives the places where neighbouring suffixes begin
to differ in order of their common length: starting from the empty string,
each round extends the strings found last by one byte to the left. Rounds stop
at the wanted length; suffixes not told apart by then share that many bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import mixed, restore_id, stored, text_bytes, with_row_id
from .repeats import Anchors, covered, repeated_spans, single_out

#: Bytes that make up an anchor.
ANCHOR = 16
#: Most copied texts whose digests go to every task (some 100 bytes each).
BROADCAST_TEXTS = 200_000


def byte_anchors(texts: list[bytes], least: int, crowded: np.ndarray) -> Anchors:
    """Each window of ``least`` bytes names the 16 bytes in it with the
    smallest hash, the leftmost of equal ones; if those are ``crowded``, all
    of its bytes."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    text = b"".join(texts)
    count = len(text) - least + 1
    if count <= 0:
        none = np.empty(0, np.int64)
        return Anchors(none, none, none, none.view(np.uint64), lambda chosen: [])
    word = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    key = mixed(word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ word[8:])
    best = key & ~np.uint64(0xFFFFFFFF) | np.arange(len(key), dtype=np.uint64)
    reach, have = least - ANCHOR + 1, 1
    while have < reach:
        step = min(have, reach - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    row = np.repeat(np.arange(len(texts)), np.maximum(sizes - least + 1, 0))
    first = np.cumsum(np.maximum(sizes - least + 1, 0)) - np.maximum(sizes - least + 1, 0)
    start = np.arange(len(row)) - first[row]  # windows that lie within one text
    at = start + (ends - sizes)[row]
    anchor = (best[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    run = np.flatnonzero(new)
    run, alone = single_out(run, key[anchor[run]], len(row), crowded)
    windows = np.diff(np.append(run, len(row)))
    begin = at[run]
    name = key[anchor[run]]
    if alone.any():
        whole = np.zeros(int(alone.sum()), np.uint64)
        for offset in [*range(0, least - 8, 8), least - 8]:
            whole = mixed(whole * np.uint64(0x9E3779B97F4A7C15) ^ word[begin[alone] + offset])
        name[alone] = whole

    def content(chosen: np.ndarray) -> list[bytes]:
        return [text[a:b] for a, b in zip(begin[chosen].tolist(), (begin + windows + least - 1)[chosen].tolist(), strict=True)]

    return Anchors(row[run], start[run], windows, name, content)


def rotation_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the text's rotations, sorted by at least ``depth`` bytes."""
    n = len(text)
    around = np.resize(text, n + 7).tobytes()
    key = np.ndarray((n,), ">u8", around, 0, (1,)).astype(np.uint64)
    sorted_bytes = 8
    while True:
        order = np.argsort(key)
        if sorted_bytes >= depth:
            return order
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.insert(ordered[1:] != ordered[:-1], 0, False))
        key = rank << np.uint64(32) | np.roll(rank, -sorted_bytes)
        sorted_bytes *= 2


def told_apart(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Where neighbours in ``order`` share fewer than ``least`` bytes.

    Works on intervals of the order that share a string. Extending a string
    by the byte before it leads to another interval; if the place after that
    one is not marked yet, its neighbours share exactly the string's length.
    """
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    to = np.empty(n, np.int64)
    to[by_byte] = np.arange(n)
    following = np.full(n, n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    table = before[by_byte].astype(np.int64) << 32 | by_byte
    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    low, high = np.zeros(1, np.int64), np.full(1, n - 1)
    for _ in range(least):
        size = high - low + 1
        own = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(own)) + (low - (np.cumsum(size) - size))[own]
        last = following[at] > high[own]  # the last of each byte in an interval
        at, own = at[last], own[last]
        end = to[at] + 1
        new = ~apart[end]
        at, own, end = at[new], own[new], end[new]
        if not len(end):
            break
        apart[end] = True
        low, high = np.searchsorted(table, before[at].astype(np.int64) << 32 | low[own]), end - 1
    return apart[:n]


def in_smaller_document(contents: list[bytes], windows: np.ndarray, doc: np.ndarray, least: int) -> np.ndarray:
    """Which windows also begin in a document with a smaller id.

    Equal contents are laid down once, with the smallest of their documents.
    """
    kinds = pa.array(contents, pa.binary()).dictionary_encode()
    kind = np.asarray(kinds.indices)
    distinct = kinds.dictionary.to_pylist()
    text = np.frombuffer(b"".join(distinct), np.uint8)
    owner = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owner, kind, doc)
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    own = sizes - least + 1
    before = np.cumsum(own) - own
    run = np.repeat(np.arange(len(own)), own)
    place = np.arange(len(run)) + (np.cumsum(sizes) - sizes - before)[run]

    order = rotation_order(text, least)
    group_of = np.empty(len(text), np.int64)
    group_of[order] = np.cumsum(told_apart(text, order, least)) - 1
    group = group_of[place]
    smallest = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, owner[run])

    occurrence = np.repeat(np.arange(len(windows)), windows)
    turn = np.arange(len(occurrence)) - (np.cumsum(windows) - windows)[occurrence]
    return smallest[group[before[kind[occurrence]] + turn]] < doc[occurrence]


def whole_copies(rows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Rows to search, and rows whose whole text a document with a smaller id
    has. Nothing of the latter stays, and whatever they repeat or others repeat
    of them lies in that document too. ``rows`` as of ``with_row_id``."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    long_enough = F.octet_length("text") >= least
    first = stored(rows.where(long_enough).select(digest, "doc_id").groupBy("digest")
                   .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copied-texts")
    if first.count() <= BROADCAST_TEXTS:  # else the texts are shuffled once more
        first = F.broadcast(first)
    marked = rows.select("*", digest).join(first, "digest", "left")
    copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    return tuple(marked.where(side).select(*rows.columns) for side in (~copy, copy))


def drop_repeated_substrings(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte that lies in a string of ``least`` bytes (16 or more)
    which also begins in a document with a smaller id.

    Texts are UTF-8 bytes, matches do not cross documents, and all strings are
    judged on the input. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed runs),
    ``kept_sha256`` and ``kept`` (the bytes left, which may cut characters). A
    null text is empty; a missing id stays missing and counts as larger than
    all others; rows that share an id do not count against each other. Other
    columns are ignored; an empty table gives no rows.
    """
    rows, copies = whole_copies(with_row_id(docs, id_col, text_col), least)
    found = repeated_spans(rows, lambda texts, crowded: byte_anchors(texts, least, crowded),
                           lambda key, contents, windows, doc: in_smaller_document(contents, windows, doc, least), least, True)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                kept, removed, runs = text, 0, 0
                if spans:
                    gone = covered(spans, len(text))
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    removed, runs = len(text) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    size = F.octet_length("text").cast("long")
    dropped = copies.select("doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                            F.sha2(F.lit(b""), 256).alias("kept_sha256"), F.lit(b"").alias("kept"))
    return restore_id(rows.join(found, "row_id", "left").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").unionByName(dropped))
