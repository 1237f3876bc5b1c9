"""Removal of lines that many documents share.

Two Bloom filters find the lines worth counting: the first holds lines seen
once, the second those seen again. Tasks build both for their own documents;
merging them marks what two tasks have seen. Only lines in the second filter
are shuffled and counted exactly.

The lines that enough documents have go into a third filter, so that texts are
cleaned where they are read. Rarer lines that it holds by chance are known from
the counts, and joined to their documents as exceptions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import chunks, id_and_text, restore_id, stored, text_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bits of a filter that travel in one row while the filters are merged.
PIECE_BITS = 1 << 16
PIECES = "piece int, once binary, again binary"


def line_key(line: bytes) -> bytes:
    """A line's key as a 128-bit digest; empty for a blank line."""
    key = line.strip(WHITE_SPACE).lower()
    return xxhash.xxh3_128_digest(key) if key else b""


def _keys_by_document(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct line keys as pairs of 64-bit numbers, and
    the number of them per document."""
    keys = [{line_key(x) for x in t.split(b"\n")} - {b""} for t in texts]
    flat = np.frombuffer(b"".join(b"".join(sorted(k)) for k in keys), np.uint64).reshape(-1, 2)
    return flat, np.fromiter(map(len, keys), np.int64, len(keys))


def _bits(keys: np.ndarray, size: int) -> np.ndarray:
    """Two bit positions per key."""
    return (keys & np.uint64(size - 1)).astype(np.int64)


def _in_filter(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which keys a merged filter holds."""
    at = _bits(keys, 8 * len(bits))
    return ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool).all(1)


def _pairs(keys: list[bytes]) -> np.ndarray:
    """Line keys as pairs of 64-bit numbers."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _pieces(once: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The used pieces of two filters that have a byte for each bit."""
    for piece in np.flatnonzero(once.reshape(-1, PIECE_BITS).any(1)):
        part = slice(piece * PIECE_BITS, (piece + 1) * PIECE_BITS)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array([piece], pa.int32()), "once": [np.packbits(once[part]).tobytes()],
            "again": [np.packbits(again[part]).tobytes()]})


def seen_again_filter(rows: DataFrame, filter_bits: int) -> np.ndarray:
    """The filter of lines that two or more documents may have."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(filter_bits, bool), np.zeros(filter_bits, bool)
        for batch in batches:
            keys, _ = _keys_by_document(text_bytes(batch.column("text")))
            order = np.lexsort((keys[:, 1], keys[:, 0]))
            keys = keys[order]
            first = np.ones(len(keys), bool)
            first[1:] = (keys[1:] != keys[:-1]).any(1)
            at = _bits(keys, filter_bits)
            repeated = ~first | once[at].all(1)
            again[at[repeated]] = True
            once[at] = True
        yield from _pieces(once, again)

    return _merged(rows.select("text").mapInArrow(build, PIECES), filter_bits)


def filter_of(keys: DataFrame, filter_bits: int) -> np.ndarray:
    """The filter of the given line keys."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(filter_bits, bool)
        for batch in batches:
            held[_bits(_pairs(batch.column("key").to_pylist()), filter_bits)] = True
        yield from _pieces(held, held)

    return _merged(keys.select("key").mapInArrow(build, PIECES), filter_bits)


def _merged(pieces: DataFrame, filter_bits: int) -> np.ndarray:
    """One filter of what tasks have seen again, or two of them once; eight bits a byte."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, o, a in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                o, a = np.frombuffer(o, np.uint8), np.frombuffer(a, np.uint8)
                if piece in once:
                    again[piece] = again[piece] | a | (once[piece] & o)
                    once[piece] = once[piece] | o
                else:
                    once[piece], again[piece] = o, a
        found = [p for p, a in again.items() if a.any()]
        yield pa.RecordBatch.from_pydict({"piece": pa.array(found, pa.int32()),
                                          "again": pa.array([again[p].tobytes() for p in found], pa.binary())})

    merged = pieces.repartition("piece").mapInArrow(merge, "piece int, again binary")
    whole = np.zeros(filter_bits // 8, np.uint8)
    for piece, again in merged.collect():  # at most filter_bits / 8 bytes
        at = piece * (PIECE_BITS // 8)
        whole[at:at + PIECE_BITS // 8] = np.frombuffer(again, np.uint8)
    return whole


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, filter_bits: int = 1 << 26,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line whose key occurs in ``min_documents`` documents or more.

    A key is the line without white space at its ends and with A-Z in lower
    case; blank lines have none and stay. Returns one row per input row:
    ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_sha256`` and ``kept_text``.
    A null or empty text is one empty line. Rows with equal ids are separate
    documents, a missing id stays missing, other columns are ignored, and an
    empty table gives no rows.

    ``filter_bits`` (a power of two, 65,536 at least) bounds each broadcast
    filter to an eighth as many bytes. A corpus with more lines than that fills
    them, and then more lines are shuffled and counted, and texts are shuffled
    to join many exceptions; the result is the same.
    """
    rows = id_and_text(docs, id_col, text_col)
    again = docs.sparkSession.sparkContext.broadcast(seen_again_filter(rows, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = again.value
        for batch in batches:
            keys, counts = _keys_by_document(text_bytes(batch.column("text")))
            hit = _in_filter(keys, bits)
            ids = np.repeat(np.asarray(batch.column("doc_id")), counts)[hit]
            found = [k.tobytes() for k in keys[hit]]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found, pa.binary())], ["doc_id", "key"])

    def taken_for_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_filter(_pairs(batch.column("key").to_pylist()), shared.value)))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rare, out = text_bytes(batch.column("text")), batch.column("rare").to_pylist(), []
            for part in chunks(texts):
                split = [t.split(b"\n") for t in texts[part]]
                keys = [line_key(x) for lines in split for x in lines]
                drop = _in_filter(_pairs([k or bytes(16) for k in keys]), shared.value).tolist()
                marked = zip(keys, drop, strict=True)
                for lines, exceptions in zip(split, rare[part], strict=True):
                    stay = {b"", *(exceptions or ())}
                    kept = [x for x, (key, hit) in zip(lines, islice(marked, len(lines)), strict=True) if not hit or key in stay]
                    left = b"\n".join(kept)
                    out.append((len(lines), len(lines) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            n, dropped, sha, left = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(sha, pa.string()), pa.array(left, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256", "kept_text"])

    found = stored(rows.mapInArrow(suspects, "doc_id long, key binary"), "suspected-lines")
    counted = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("documents")), "counted-lines")
    shared = docs.sparkSession.sparkContext.broadcast(filter_of(counted.where(F.col("documents") >= min_documents), filter_bits))
    # Stored tables tell their size: texts stay where they are while exceptions are few.
    rarer = stored(counted.where(F.col("documents") < min_documents).select("key").mapInArrow(taken_for_shared, "key binary"), "rarer-lines")
    exceptions = stored(found.join(rarer, "key").groupBy("doc_id").agg(F.collect_set("key").alias("rare")), "kept-lines")
    out = rows.join(exceptions, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept_text string")
    return restore_id(out)
