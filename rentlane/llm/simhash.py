"""Near duplicates by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits; similar
documents differ in few of them. Fingerprints within a small distance are
found with a hierarchical index: sorted by Gray rank, neighbours share many
bits, so a group of them is described by the bits on which all agree, and a
whole group is passed over once those bits differ too much.

To spread the work, fingerprints are dealt into blocks that agree on some
bits. With one part more than the distance allowed, two close fingerprints
agree on at least one part, so they meet in some block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import id_and_text, restore_id, stored, text_bytes
from .components import components

#: Members of a block beyond which it is dealt out again by further bits.
BLOCK_MEMBERS = 8192
#: Fingerprints that share an index; small blocks are put together.
INDEX_MEMBERS = 2048
LEAF, FAN_OUT = 16, 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set when it is in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42)
                       for a, b in zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        some = hashes[part:part + 65536]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) per document."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(add, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the order of the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def close_pairs(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct fingerprints (sorted by Gray rank) that differ
    in at most ``most`` bits, in portions."""
    full = ~np.uint64(0)
    levels = [(prints, np.full(len(prints), full))]
    size = LEAF
    while len(levels[-1][0]) > 1:
        pattern, mask = levels[-1]
        cuts = np.arange(0, len(pattern), size)
        ones = np.bitwise_and.reduceat(pattern & mask, cuts)
        zeros = np.bitwise_and.reduceat(~pattern & mask, cuts)
        levels.append((ones, ones | zeros))  # the bits on which the whole group agrees
        size = FAN_OUT
    work = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, a, b = work.pop()
        pattern, mask = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= most
        a, b = a[near], b[near]
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        size = LEAF if level == 1 else FAN_OUT
        below = len(levels[level - 1][0])
        step = np.arange(size)
        for part in range(0, len(a), 8192):
            x = np.repeat(a[part:part + 8192, None] * size + step, size, axis=1).ravel()
            y = np.tile(b[part:part + 8192, None] * size + step, (1, size)).ravel()
            keep = (x < below) & (y < below) & (x <= y)
            work.append((level - 1, x[keep], y[keep]))


def links_in_block(prints: np.ndarray, nodes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what close pairs connect, at most one per node."""
    order = np.argsort(gray_rank(prints))
    prints, nodes = prints[order], nodes[order]
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, most):
        while True:
            while (root != root[root]).any():
                root = root[root]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                break
            np.minimum.at(root, high, low)
    while (root != root[root]).any():
        root = root[root]
    linked = root != np.arange(len(root))
    return nodes[linked], nodes[root[linked]]


def _parts(fixed: int, parts: int) -> list[int]:
    """Masks that each fix another part of the bits that are still free."""
    free = [i for i in range(64) if not fixed >> i & 1]
    return [fixed | sum(1 << i for i in part.tolist()) for part in np.array_split(free, parts)]


def close_links(prints: DataFrame, most: int, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints are close.

    ``prints`` has distinct longs ``fingerprint`` and their ``node``. Blocks
    with over ``block_members`` fingerprints are dealt out again by more
    bits until none is too large, so that no task gets an unbounded one.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    link = "a long, b long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come block by block. Any close pair is a link, so several small
        # blocks may share one index.
        held, size = [], 0
        for batch in batches:
            columns = [np.asarray(batch.column(c)) for c in ("fingerprint", "node", "mask", "value")]
            for at in range(0, len(batch), INDEX_MEMBERS):
                part = [c[at:at + INDEX_MEMBERS] for c in columns]
                held.append(part)
                size += len(part[0])
                same = (part[2] == part[2][-1]) & (part[3] == part[3][-1])
                if size >= INDEX_MEMBERS and not same.all():
                    whole = int(np.flatnonzero(~same)[-1]) + 1
                    held[-1] = [c[:whole] for c in part]
                    yield index(held)
                    held = [[c[whole:] for c in part]]
                    size = len(held[0][0])
        if held:
            yield index(held)

    def index(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        values, first = np.unique(np.concatenate([h[0] for h in held]), return_index=True)
        a, b = links_in_block(values.view(np.uint64), np.concatenate([h[1] for h in held])[first], most)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    found = None
    masks = _parts(0, most + 1)
    left = prints.withColumn("mask", F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks])))
    while True:
        left = left.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(left.groupBy("mask", "value").count().where(F.col("count") > block_members), "large-blocks")
        any_large = not sizes.isEmpty() and min(64 - m.bit_count() for m in masks) > 12
        small = left.join(sizes, ["mask", "value"], "left_anti") if any_large else left
        links = (small.select("fingerprint", "node", "mask", "value").repartition("mask", "value")
                 .sortWithinPartitions("mask", "value").mapInArrow(search, link))
        found = links if found is None else found.unionByName(links)
        if not any_large:
            return found
        finer = {m: _parts(m, most + 1) for m in masks}
        table = prints.sparkSession.createDataFrame(
            [(signed(m), signed(x)) for m, xs in finer.items() for x in xs], "mask long, finer long")
        left = (left.join(sizes, ["mask", "value"], "left_semi").join(F.broadcast(table), "mask")
                .select("fingerprint", "node", F.col("finer").alias("mask")))
        masks = sorted({x for xs in finer.values() for x in xs})


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints link at ``max_bits`` or fewer
    differing bits, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; null, empty and
    blank texts have fingerprint zero and link like any other. Returns one
    row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group (null if all ids in it are
    missing). Other columns are ignored; an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    # Nodes are fingerprints, since several documents may lack an id.
    links = close_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    reached = components(links)
    labelled = distinct.join(reached, distinct.fingerprint == reached.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(labelled.join(least, "component").select("fingerprint", "component_id"), "named-fingerprints")
    out = rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    return restore_id(out, "doc_id", "component_id")
