"""Probability of words over all ways to cut them into vocabulary pieces.

Places between the bytes of a word are the nodes of a lattice, and each piece
that matches there is a link with a weight. The forward recursion adds up all
paths in log space. It runs over many words at once: links of one length that
end at the same place of their words never meet in one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Pieces:
    """A vocabulary of byte strings, as a tree that is searched byte by byte."""

    def __init__(self, pieces: list[bytes]):
        child: dict[int, int] = {}
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = child.setdefault(node << 8 | byte, len(child) + 1)
            ends[node] = number
        self.keys = np.array(sorted(child), np.int64)
        self.nodes = np.array([child[k] for k in self.keys.tolist()], np.int64)
        self.piece = np.full(len(child) + 1, -1, np.int64)
        self.piece[list(ends)] = list(ends.values())

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Where each byte leads, or -1."""
        key = node << 8 | byte
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.nodes[at], -1)


class Lattice(NamedTuple):
    """Links of many words: nodes where each starts and ends, and its piece.

    They are in an order in which every node is finished before links leave it;
    ``cuts`` bounds the runs of links that can be followed at once. ``first``
    and ``last`` are the nodes where words begin and end.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    cuts: list[int]
    first: np.ndarray
    last: np.ndarray


def lattice(words: list[bytes], pieces: Pieces) -> Lattice:
    """All pieces that match within the words."""
    lengths = np.array([len(w) for w in words], np.int64)
    last = np.cumsum(lengths + 1) - 1
    first = last - lengths
    # A node for each byte and one after each word.
    text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int64)
    word_end = np.repeat(last, lengths + 1)
    place = np.arange(len(text)) - np.repeat(first, lengths + 1)
    at = np.flatnonzero(word_end > np.arange(len(text)))
    node, length, found = np.zeros(len(at), np.int64), 0, []
    while len(at):
        node = pieces.step(node, text[at + length])
        at, node = at[node >= 0], node[node >= 0]
        length += 1
        match = pieces.piece[node] >= 0
        found.append((at[match], np.full(match.sum(), length), pieces.piece[node[match]]))
        inside = at + length < word_end[at]
        at, node = at[inside], node[inside]
    start, length, piece = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 3
    end_place = place[start] + length
    short = end_place.max(initial=0) < 1 << 16
    order = np.argsort(end_place.astype(np.uint16) if short else end_place, kind="stable")
    start, length, piece, end_place = start[order], length[order], piece[order], end_place[order]
    changes = np.flatnonzero((np.diff(end_place) != 0) | (np.diff(length) != 0)) + 1
    return Lattice(start, start + length, piece, [0, *changes.tolist(), len(start)] if len(start) else [0], first, last)


def _forward(links: Lattice, weight: np.ndarray) -> np.ndarray:
    """Log weight of all paths from a word's beginning to each node."""
    total = np.full(links.last[-1] + 1 if len(links.last) else 0, -np.inf)
    total[links.first] = 0
    for i, j in zip(links.cuts, links.cuts[1:]):
        end = links.end[i:j]
        total[end] = np.logaddexp(total[end], total[links.start[i:j]] + weight[i:j])
    return total


def log_weights(words: list[bytes], pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's weight, summed over its segmentations;
    ``weights`` are the logarithms of the pieces'."""
    links = lattice(words, pieces)
    return _forward(links, weights[links.piece])[links.last]


def expected_uses(words: list[bytes], pieces: Pieces, weights: np.ndarray) -> np.ndarray:
    """How often each piece occurs in the words, segmentations weighted by
    their share of the word's weight."""
    links = lattice(words, pieces)
    weight = weights[links.piece]
    before = _forward(links, weight)
    after = np.full(len(before), -np.inf)
    after[links.last] = 0
    for i, j in reversed(list(zip(links.cuts, links.cuts[1:]))):
        start = links.start[i:j]
        after[start] = np.logaddexp(after[start], after[links.end[i:j]] + weight[i:j])
    word_total = np.repeat(before[links.last], links.last - links.first + 1)
    with np.errstate(invalid="ignore"):
        share = np.exp(before[links.start] + weight + after[links.end] - word_total[links.start])
    return np.bincount(links.piece, weights=np.nan_to_num(share), minlength=len(weights))


def runs(words: list[bytes], most: int = 200_000) -> Iterator[list[bytes]]:
    """Cut a list into runs of about ``most`` bytes, to bound a lattice's size."""
    run, held = [], 0
    for w in words:
        run.append(w)
        held += len(w) + 1
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run
