"""Exact duplicates: equal texts, white space aside.

Every text is reduced to a digest. A cuckoo filter per slice of the digest
space indexes the live digests: a digest that the filter already holds is a
suspected repeat, and only suspects are grouped by their whole digest. The
filter supports deletion, so the same index answers which incoming documents
repeat a live corpus from which others were withdrawn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import mixed, restore_id, stored, text_bytes, with_row_id

WHITE_SPACE = b" \t\n\x0b\x0c\r"
INSERT, DELETE, OFFER = 0, 1, 2


class CuckooIndex:
    """A cuckoo filter over 64-bit keys that keeps the keys for resizing.

    Each bucket has four slots of 32-bit fingerprints; a key lives in one of
    two buckets. When an insertion finds no room after ``kicks`` evictions,
    the table doubles and is filled again from the stored keys.
    """

    def __init__(self, buckets: int = 1024, kicks: int = 64) -> None:
        self.kicks = kicks
        self.keys = [np.empty(0, np.uint64)]
        self.table = np.zeros((buckets, 4), np.uint32)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mixed(keys)
        prints = np.maximum((h >> np.uint64(32)).astype(np.uint32), 1)
        first = (h & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be live; never false for a live one."""
        prints, a, b = self._places(keys)
        return ((self.table[a] == prints[:, None]) | (self.table[b] == prints[:, None])).any(1)

    def insert(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not live yet."""
        self.keys.append(keys)
        if not self._place(keys):
            self._grow()

    def delete(self, keys: np.ndarray) -> None:
        """Remove live keys; keys that are not live are left alone."""
        live = np.concatenate(self.keys)
        gone = np.intersect1d(live, keys)
        self.keys = [live[~np.isin(live, gone)]]
        for prints, a, b in zip(*self._places(gone), strict=True):
            for bucket in (a, b):
                slots = np.flatnonzero(self.table[bucket] == prints)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break

    def _grow(self) -> None:
        live = np.concatenate(self.keys)
        self.keys = [live]
        size = len(self.table)
        while True:
            size *= 2
            self.table = np.zeros((size, 4), np.uint32)
            if self._place(live):
                return

    def _place(self, keys: np.ndarray) -> bool:
        if sum(map(len, self.keys)) > 3.6 * len(self.table):
            return False
        prints, bucket, other = self._places(keys)
        for turn in range(self.kicks):
            if not len(prints):
                return True
            # One newcomer per bucket and turn; the rest try their other bucket next.
            _, chosen = np.unique(bucket, return_index=True)
            at, new = bucket[chosen], prints[chosen]
            empty = self.table[at] == 0
            room = empty.any(1)
            slot = np.where(room, empty.argmax(1), turn % 4)
            evicting = ~room & (turn >= 2)
            old = self.table[at, slot]
            placed = room | evicting
            self.table[at[placed], slot[placed]] = new[placed]
            waiting = np.ones(len(prints), bool)
            waiting[chosen[placed]] = False
            out, home = old[evicting], at[evicting]
            prints, bucket, other = (np.concatenate([prints[waiting], out]),
                                     np.concatenate([other[waiting], self._other(home, out)]),
                                     np.concatenate([bucket[waiting], home]))
        return not len(prints)


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``row_id`` (a hash of id and text),
    ``n_points`` (code points of the original text), ``digest`` (SHA-256 of
    the text without white space) and ``key`` (the digest's first 64 bits)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in text_bytes(batch.column("text"))]
            keys = np.frombuffer(b"".join(d[:8] for d in found), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row_id", "n_points")), pa.array(found, pa.binary()), pa.array(keys)],
                ["doc_id", "row_id", "n_points", "digest", "key"])

    rows = with_row_id(docs, id_col, text_col)
    return (rows.select("doc_id", "row_id", F.length("text").cast("long").alias("n_points"), "text")
            .mapInArrow(digest, "doc_id long, row_id long, n_points long, digest binary, key long"))


def suspected_repeats(steps: DataFrame) -> DataFrame:
    """Keys offered while the index may hold them already, each once.

    ``steps`` has ``key`` and ``step``: INSERT, DELETE or OFFER, applied in
    this order; inserted keys are distinct. An offered key that is new becomes live.
    """
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch sends each key once, so a text with very many copies costs
        # its slice of the index one row per batch.
        for batch in batches:
            step = np.asarray(batch.column("step"))
            key = np.asarray(batch.column("key"))
            for s in np.unique(step):
                keys, counts = np.unique(key[step == s], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.full(len(keys), s, np.int32)), pa.array(counts > 1)],
                    ["key", "step", "again"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live = CuckooIndex()
        for batch in batches:
            step = np.asarray(batch.column("step"))
            key = np.asarray(batch.column("key")).view(np.uint64)
            again = batch.column("again").to_numpy(zero_copy_only=False)
            for s in (INSERT, DELETE, OFFER):
                mine = step == s
                keys, place, counts = np.unique(key[mine], return_inverse=True, return_counts=True)
                if not len(keys):
                    continue
                if s == INSERT:
                    live.insert(keys)  # also a key that looks present: deleting its double must not hide it
                    continue
                if s == DELETE:
                    live.delete(keys)
                    continue
                held = live.contains(keys)
                live.insert(keys[~held])
                repeated = held | (counts > 1)
                repeated[place[again[mine]]] = True
                yield pa.RecordBatch.from_arrays([pa.array(keys[repeated].view(np.int64))], ["key"])

    return (steps.select("key", F.col("step").cast("int").alias("step"))
            .mapInArrow(thin, "key long, step int, again boolean")
            .repartition("key").sortWithinPartitions("step")
            .mapInArrow(index, "key long").distinct())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of each set of equal texts.

    Texts are equal when identical without ASCII white space; null counts as
    empty. Of equal texts the one with the most code points stays, then the
    smallest id (a missing id is larger than any). Returns one row per input
    row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (lower-case hex) and ``row_id``. Rows that repeat both id and length of the one that
    stays are all marked as kept. Other columns are ignored; an empty table
    gives no rows.
    """
    found = stored(digests(docs, id_col, text_col), "digests")
    suspects = suspected_repeats(found.select("key", F.lit(OFFER).alias("step")))
    # The whole digest decides; the filter only spares the others the grouping.
    # Stored, since Spark can split the join of a very common text only where it doesn't follow the grouping.
    groups = stored(found.join(suspects, "key", "left_semi").groupBy("digest")
              .agg(F.min(F.struct((-F.col("n_points")).alias("shortness"), "doc_id")).alias("best"),
                   F.count(F.lit(1)).alias("size")), "equal-texts")
    alone = F.col("best").isNull()
    out = found.join(groups, "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        (alone | ((F.col("best.doc_id") == F.col("doc_id")) & (F.col("best.shortness") == -F.col("n_points")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row_id")
    return restore_id(out, "doc_id", "keep_id")


def repeats_of_live(incoming: DataFrame, live: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Incoming digests whose text is in the live corpus.

    All three are results of ``digests``; what ``withdrawn`` lists has left
    the corpus. Returns the rows of ``incoming`` with an equal digest among
    the live ones that were not withdrawn.
    """
    gone = withdrawn.select("digest").distinct()
    rows = (live.select("key", F.lit(INSERT).alias("step")).distinct()
            .unionByName(withdrawn.select("key", F.lit(DELETE).alias("step")))
            .unionByName(incoming.select("key", F.lit(OFFER).alias("step"))))
    suspects = suspected_repeats(rows)
    kept = live.join(gone, "digest", "left_anti").select("digest").distinct()
    return incoming.join(suspects, "key", "left_semi").join(kept, "digest", "left_semi").select(*incoming.columns)
