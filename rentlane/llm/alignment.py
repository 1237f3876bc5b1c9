"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut before white space, so a text falls into segments, each a
run of white space and what follows it, that can be aligned on their own. Each
task works out its distinct segments once, all together. The links of each text
are kept, so their counts can be looked up later without reading the text again.

Within them every token points to the token of the other side that overlaps it
and reaches farthest right; a token that none outreaches points to itself.
Following two pointers at once, again and again, leads every token to the last
one of its group in a few turns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import chunks, id_and_text, restore_id, stored
from .frequent import frequent
from .packing import SPLIT, load_vocabulary

#: What Unicode counts as white space.
WHITE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
         "\u2028\u2029\u202f\u205f\u3000")
#: By byte: whether it is white space.
BLANK = np.isin(np.arange(256), [ord(c) for c in WHITE if c.isascii()])
#: White space of two or three bytes, read as numbers.
WIDE = [int.from_bytes(c.encode(), "big") for c in WHITE if not c.isascii()]
#: Segments that are encoded as one text.
RUN = 2_000
#: Bytes of text, or of links, that are handled together.
CHUNK = 8_000_000
#: Most token pairs whose counts go to every task (17 bytes each).
BROADCAST_PAIRS = 1_000_000


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), loaded
    from their files' contents where they are first used."""

    def __init__(self, byte_file: str, piece_file: str):
        self.ranks, _ = load_vocabulary(byte_file)
        with open(byte_file, encoding="utf-8") as f:
            self.definition = f.read()
        with open(piece_file, "rb") as f:
            self.model = f.read()

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("ranks", "definition", "model")}

    @cached_property
    def _bytewise(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _slower(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def a_lengths(self) -> np.ndarray:
        lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        lengths[list(self.ranks.values())] = [len(t) for t in self.ranks]
        return lengths

    @cached_property
    def b_bytes(self) -> list[bytes]:
        p = self._pieces
        return [bytes([int(p.id_to_piece(i)[3:5], 16)]) if p.is_byte(i) else
                b"" if p.is_control(i) else p.id_to_piece(i).replace("▁", " ").encode()
                for i in range(p.get_piece_size())]

    @cached_property
    def b_lengths(self) -> np.ndarray:
        return np.array([len(t) for t in self.b_bytes], np.int64)

    @cached_property
    def pair_type(self) -> np.dtype:
        """Holds ``a * len(b_lengths) + b``, the number of a pair of ids."""
        return np.dtype(np.uint32 if len(self.a_lengths) * len(self.b_lengths) <= 1 << 32 else np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides for whole segments of a text; none where their
        bytes differ from the text's."""
        # Segments start with white space, so nothing merges with the full stop
        # that keeps the model from adding a space to them.
        text = "." + text
        b = self._pieces.encode(text)
        if b"".join([self.b_bytes[i] for i in b]) != b" " + text.encode():
            return None
        try:
            a = self._bytewise.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # tiktoken can't split very long runs of white space
            a = self._slower.encode(text, add_special_tokens=False).ids
        b = np.array(b, np.int64)
        return np.asarray(a, np.int64)[1:], b[np.cumsum(self.b_lengths[b]) > 2]


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the A token that ends its group.

    The arrays hold where the tokens of each side end; both sides cover the
    same bytes. A group is a set of tokens linked by overlaps.
    """
    n = len(a_end)
    over_a, over_b = np.searchsorted(b_end, a_end), np.searchsorted(a_end, b_end)
    to = np.concatenate([np.where(b_end[over_a] > a_end, n + over_a, np.arange(n)), over_b])
    while True:
        beyond = to[to]
        if np.array_equal(beyond, to):
            return to[:n], to[n:]
        to = beyond


def segments_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut texts, each with a space before it, into segments.

    Returns where the segments of each text end, the number of each segment,
    and the distinct segments by number. Empty texts have none.
    """
    coded = [b" " + t.encode() if t else b"" for t in texts]
    data, ends = np.frombuffer(b"".join(coded), np.uint8), np.cumsum([len(t) for t in coded])
    del coded
    blank = BLANK[data]
    # Pieces may join marks with a carriage return after them, so none begins there.
    begins = blank & (data != ord("\r"))
    begins[1:] &= ~blank[:-1]
    wide = np.flatnonzero(begins[3:] & (data[2:-1] > 127)) + 3
    before = data[wide - 3].astype(np.int64) << 16 | data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    begins[wide[np.isin(before, WIDE) | np.isin(before & 0xFFFF, WIDE)]] = False
    begins[ends[ends < len(data)]] = True
    starts = np.flatnonzero(begins)
    found = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
    return np.searchsorted(starts, ends), found.indices.to_numpy(), found.dictionary.to_pylist()


def _runs(segments: list[str]) -> Iterator[slice]:
    """Runs of segments to encode as one text. Segments with white space at
    their end close a text, so they close a run."""
    start = 0
    for i, s in enumerate(segments):
        if i - start == RUN - 1 or s[-1] in WHITE:
            yield slice(start, i + 1)
            start = i + 1
    if start < len(segments):
        yield slice(start, len(segments))


class Segments:
    """Distinct segments, aligned all at once.

    ``whole`` says for which of them both sides give their bytes back; the
    others have no tokens.
    """

    def __init__(self, segments: list[str], tokenizers: Tokenizers):
        self.whole = np.ones(len(segments), bool)
        found = []
        for run in _runs(segments):
            ids = tokenizers.encode("".join(segments[run]))
            if ids:
                found.append(ids)
                continue
            for i in range(run.start, run.stop):
                ids = tokenizers.encode(segments[i])
                if ids:
                    found.append(ids)
                else:
                    self.whole[i] = False
        self.a, self.b = (np.concatenate([np.empty(0, np.int64), *(x[side] for x in found)]) for side in (0, 1))
        self.a_end, self.b_end = np.cumsum(tokenizers.a_lengths[self.a]), np.cumsum(tokenizers.b_lengths[self.b])
        self.end = np.cumsum([len(s.encode()) if ok else 0 for s, ok in zip(segments, self.whole, strict=True)])

    def per_segment(self, ends: np.ndarray) -> np.ndarray:
        """How many of these places, in rising order, lie in each segment."""
        return np.diff(np.searchsorted(ends, self.end, side="right"), prepend=0)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many links each segment has, and the A id and B id of each link.
        Two tokens overlap in one run of bytes, which ends where either ends."""
        a_here, b_here = np.bincount(self.a_end), np.bincount(self.b_end)
        ends = np.flatnonzero(a_here + b_here)
        return self.per_segment(ends), self.a[np.cumsum(a_here)[ends - 1]], self.b[np.cumsum(b_here)[ends - 1]]

    def groups(self) -> tuple[np.ndarray, list[bytes]]:
        """How many groups each segment has, and their ids as text."""
        n_a, n_b = len(self.a), len(self.b)
        a_last, b_last = last_of_group(self.a_end, self.b_end)
        is_last = a_last == np.arange(n_a)
        lasts, group = np.flatnonzero(is_last), np.cumsum(is_last) - 1
        a_group, b_group = group[a_last], group[b_last]
        a_sizes, b_sizes = np.bincount(a_group, minlength=len(lasts)), np.bincount(b_group, minlength=len(lasts))
        # Places of the ids, group by group and A before B.
        a_place = np.arange(n_a) + (np.cumsum(b_sizes) - b_sizes)[a_group]
        b_place = np.arange(n_b) + np.cumsum(a_sizes)[b_group]
        numbers = np.array([b"%d" % i for i in range(1 + max(self.a.max(initial=0), self.b.max(initial=0)))])
        written = np.empty(n_a + n_b, [("id", numbers.dtype), ("then", "S1")])
        written["id"][a_place], written["id"][b_place] = numbers[self.a], numbers[self.b]
        written["then"] = b","
        written["then"][a_place[lasts]] = b"|"
        written["then"][np.cumsum(a_sizes + b_sizes) - 1] = b";"
        n_tokens = self.per_segment(self.a_end) + self.per_segment(self.b_end)
        written["then"][np.cumsum(n_tokens[self.whole]) - 1] = b"\n"
        # Short numbers are filled up with zero bytes.
        lines = iter(written.tobytes().translate(None, b"\0").split(b"\n"))
        return self.per_segment(self.a_end[lasts]), [next(lines) if ok else b"" for ok in self.whole.tolist()]


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Exact sums of the runs of integers that end at these places."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends], prepend=0)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _link(texts: list[str], tokenizers: Tokenizers) -> list[pa.Array]:
    """The columns of ``linked`` after the id."""
    ends, numbers, segments = segments_of(texts)
    known = Segments(segments, tokenizers)
    # Texts that a side can't hold have no tokens.
    rows = [r if known.whole[r].all() else r[:0] for r in np.split(numbers, ends[:-1])]
    n_groups, groups = known.groups()
    digests = [sha256(b";".join([groups[i] for i in r.tolist()])).hexdigest() if len(r) else "" for r in rows]
    del segments, groups
    n_links, a, b = known.links()
    pairs = (a * len(tokenizers.b_lengths) + b).astype(tokenizers.pair_type)
    first = np.cumsum(n_links) - n_links
    per_segment = np.stack([known.per_segment(known.a_end), known.per_segment(known.b_end), n_groups, n_links])
    sums = np.stack([per_segment[:, r].sum(axis=1) for r in rows])
    return [*map(pa.array, sums.T), pa.array(digests, pa.string()),
            pa.array([pairs[_ranges(first[r], n_links[r])].tobytes() for r in rows], pa.binary())]


def linked(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens, groups and links of each text. ``links`` holds the numbers of
    the linked pairs as an array of ``pair_type``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("text").to_pylist()
            for part in chunks(contents, CHUNK):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.start, part.stop - part.start), *_link(contents[part], tokenizers)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return texts.mapInArrow(link, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                  "groups_sha256 string, links binary")


def pair_counts(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How many links of the corpus hold each ``pair`` of ids: ``n``, and
    whether no other A id has more links with its B id: ``best``."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links").to_pylist()
            for part in chunks(links, CHUNK):
                pairs, n = np.unique(np.frombuffer(b"".join(links[part]), tokenizers.pair_type), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    pairs = stored(texts.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                   "token-pairs").withColumn("b", F.col("pair") % len(tokenizers.b_lengths))
    # One row per id of the vocabulary.
    most = F.broadcast(pairs.groupBy("b").agg(F.max("n").alias("most")))
    return pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
          id_col: str = "doc_id", text_col: str = "text", broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align each text's tokens of a byte-level BPE tokenizer (A) with those of
    a SentencePiece model (B).

    Both read the text after a space; strings of special tokens are ordinary
    text. Groups are the smallest runs of bytes at whose ends tokens of both
    sides end. A link is a pair of an A and a B token that overlap, and its
    count says how many links of the corpus hold the same two ids. Returns per
    row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their B id), ``count_sum`` (over all
    links) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts whose bytes a side doesn't give back, have
    no tokens: zeros and an empty digest. A missing id stays missing, repeated
    rows count each and stay, other columns are ignored, and an empty table
    gives no rows. A text is aligned whole by one task, whatever its length.

    The files are by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names. Counts of the ``broadcast_pairs``
    most frequent pairs go to every task, others are joined.
    """
    tokenizers = Tokenizers(byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                            piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = stored(linked(id_and_text(docs, id_col, text_col), tokenizers), "token-links")
    pairs = stored(pair_counts(texts, tokenizers), "token-pairs-best")
    common = frequent(pairs, "n", broadcast_pairs)
    top = pairs.where(common).toArrow().sort_by("pair")
    top = docs.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = top.value
        pair = pair.astype(tokenizers.pair_type)
        for batch in batches:
            by_text = batch.column("links").to_pylist()
            for part in chunks(by_text, CHUNK):
                links = np.frombuffer(b"".join(by_text[part]), tokenizers.pair_type)
                ends = np.cumsum([len(t) // links.itemsize for t in by_text[part]])
                at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
                hit = pair[at] == links if len(pair) else np.zeros(len(links), bool)
                at, hits = at[hit], np.append(0, np.cumsum(hit))[ends]
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends - hits), pa.int32()),
                                                pa.array(links[~hit].astype(np.int64)))
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(_sums(best[at], hits)), pa.array(_sums(n[at], hits)), rare],
                    [*kept, "n_best", "count_sum", "rare"])

    measured = stored(texts.mapInArrow(
        look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "n_best long, count_sum long, rare array<long>").withColumn("row", F.monotonically_increasing_id()), "aligned")
    others = (measured.select("row", F.explode("rare").alias("pair")).join(pairs.where(~common), "pair")
              .groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best")))
    return restore_id(measured.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256"))
