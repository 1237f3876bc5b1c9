"""Packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for which lengths share a
sequence, so the packing is worked out on that table, which has at most one
row per length however large the corpus. Pieces then look up their place by
their rank among those of equal length.

Pieces over a third of a sequence go at most two to a sequence: the longest
left is matched with the longest that still fits. Shorter pieces follow from
long to short, each into the smallest gap that holds it.
"""

from __future__ import annotations

import bisect
import json
import os
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import id_and_text, restore_id, stored

#: How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
#: A group of sequences: the first one's number, how many, tokens used in each.
Bins = tuple[int, int, int]


def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte ranks and special tokens of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    # Such files write each byte as a printable character: the printable ones
    # of Latin-1 stand for themselves, the others follow from code point 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}, special


def tokenized_pieces(docs: DataFrame, length: int, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """Cut each document's ids, with an end mark after them, into pieces.

    ``slice`` is the task that made a piece and ``place`` its number among
    that task's pieces of equal length.
    """
    ranks, special = load_vocabulary(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        slower = cache(lambda: Tokenizer.from_str(definition))

        def encode(text: str) -> np.ndarray:
            try:
                return encoder.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # tiktoken can't split very long runs of white space
                return np.array(slower().encode(text, add_special_tokens=False).ids, np.uint32)

        seen = [0] * (length + 1)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(encode(text), END).astype("<u4")
                first = len(ids) % length or length
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, end - length)
                    n = end - start
                    rows.append((doc_id, piece, start, n, crc32(ids[start:end]), part, seen[n]))
                    seen[n] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "slice", "place"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return id_and_text(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, slice int, place long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset): from that rank on, pieces of that length fill one sequence after
    another, so many in each, beginning at that offset.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []
    bins: dict[int, list[Bins]] = {}
    opened = 0

    def place(n: int, pieces: int, first: int, each: int, offset: int) -> None:
        plan.append((n, rank[n], first, each, offset))
        rank[n] += pieces
        left[n] -= pieces

    def leave(first: int, count: int, used: int) -> None:
        gap = capacity - used
        if count and gap:
            if gap not in bins:
                bisect.insort(gaps, gap)
            bins.setdefault(gap, []).append((first, count, used))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        fits = bisect.bisect_right(large, capacity - n) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == n and left[n] == 1:
            partner = large[fits - 1] if fits else None
        pairs = 0 if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
        if pairs:
            place(n, pairs, opened, 1, 0)
            place(partner, pairs, opened, 1, n)
            leave(opened, pairs, n + partner)
            opened += pairs
        else:
            alone = left[n]
            place(n, alone, opened, 1, 0)
            leave(opened, alone, n)
            opened += alone
        large = [x for x in large if left[x]]

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect.bisect_left(gaps, n)
            if at == len(gaps):
                first, count, used = opened, -(-left[n] // (capacity // n)), 0
                opened += count
            else:
                gap = gaps[at]
                first, count, used = bins[gap].pop()
                if not bins[gap]:
                    del bins[gap], gaps[at]
            each = (capacity - used) // n
            full = min(count, left[n] // each)
            if full:
                place(n, full * each, first, each, used)
                leave(first, full, used + each * n)
            if full < count and left[n]:
                rest = left[n]
                place(n, rest, first + full, rest, used)
                leave(first + full, 1, used + rest * n)
                full += 1
            leave(first + full, count - full, used)
    return plan


def pack(docs: DataFrame, length: int = 2048, tokenizer_file: str | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a place in sequences of at most ``length`` tokens.

    Each document is its token ids and an end mark. One longer than a
    sequence is cut into full pieces, the first of which may be shorter.
    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``. Null and
    empty texts are one end mark, a missing id stays missing, repeated rows
    are packed each, other columns are ignored, and an empty table gives no
    rows.

    ``tokenizer_file`` is a byte-level BPE file in the tokenizers format, by
    default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(tokenized_pieces(docs, length, path, id_col, text_col), "pieces")
    by_slice = pieces.groupBy("slice", "length").count()
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in by_slice.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, length)) or np.empty((0, 5)), np.int64).reshape(-1, 5)
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_slice.select("slice", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            n, rank = np.asarray(batch.column("length")), np.asarray(batch.column("rank"))
            row = plan[np.searchsorted(keys, n << 48 | rank, side="right") - 1] if len(n) else plan[:0]
            turn = rank - row[:, 1]
            each = np.maximum(row[:, 3], 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:5]), pa.array(row[:, 2] + turn // each), pa.array(row[:, 4] + turn % each * n)], names)

    ranked = pieces.join(earlier, ["slice", "length"]).select(*names[:5], (F.col("earlier") + F.col("place")).alias("rank"))
    return restore_id(ranked.mapInArrow(
        look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
