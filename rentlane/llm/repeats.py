"""Search for long strings that occur in several places of a corpus.

Comparing every window of every text would shuffle far more than the corpus.
Instead each window names an anchor inside it, chosen by the window's own
content, so equal windows name equal anchors. Few anchors serve all windows:

1. The anchors' keys are shuffled, and keys that occur only once drop out.
2. Each text learns which of its anchors are left and sends the windows around
   them, by key, to where they are compared.
3. Each text gets back the spans that its repeated windows cover.

An anchor that very many windows name, such as one in a common heading, would
bring them all to one task. A sample of the texts shows these anchors, and each
window that names one goes by a hash of its whole content instead.

What is alike within one batch is settled there, and one copy goes on as a
witness for the others, so a passage with very many copies costs each task no
more than a few rows for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import chunks, mixed, text_bytes

#: Bytes of windows that are compared at once, unless one key has more. Small
#: blocks stay in a processor's cache.
BLOCK_BYTES = 100_000
#: Rows that are added to a block at once.
STEP_ROWS = 1000
#: Bytes of texts whose anchors are searched at once, for the same reason.
CUT_BYTES = 200_000
#: Share of texts that are searched for crowded anchors, and how many different
#: runs of windows name one of those there: some 5,000 in all texts.
SAMPLE = 0.002
CROWD = 10


@dataclass
class Anchors:
    """Anchors of a batch of texts, each with the run of windows that name it.

    ``row`` is the text's place in the batch, ``start`` the first window's
    place in the text, ``windows`` their number, ``key`` the anchor's content
    as a hash. ``content`` gives the windows of chosen anchors, named in ascending
    order, as bytes.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    content: Callable[[np.ndarray], list[bytes]]


#: Finds the anchors of some texts.
Cut = Callable[[list[bytes]], Anchors]
#: The same, given the keys of crowded anchors.
CrowdedCut = Callable[[list[bytes], np.ndarray], Anchors]
#: Marks the repeated windows among runs of windows: gets their keys, contents,
#: numbers of windows and documents, returns a flag for each window in turn.
Compare = Callable[[np.ndarray, list[bytes], np.ndarray, np.ndarray], np.ndarray]


def find_anchors(cut: Cut, texts: list[bytes]) -> Anchors:
    """The anchors of one or more texts, searched in short runs of texts."""
    runs = list(chunks(texts, CUT_BYTES))
    found = [cut(texts[run]) for run in runs]
    first = np.cumsum([0] + [len(a.key) for a in found])

    def content(chosen: np.ndarray) -> list[bytes]:
        at = np.searchsorted(chosen, first)
        return [c for i, a in enumerate(found) for c in a.content(chosen[at[i]:at[i + 1]] - first[i])]

    return Anchors(np.concatenate([a.row + run.start for a, run in zip(found, runs, strict=True)]),
                   *(np.concatenate([getattr(a, name) for a in found]) for name in ("start", "windows", "key")), content)


def single_out(run: np.ndarray, key: np.ndarray, windows: int, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut runs whose key is crowded into single windows.

    ``run`` has the first of each run among all ``windows``. Returns the same
    for the new runs, and which of them were cut.
    """
    alone = np.isin(key, crowded)
    if not alone.any():
        return run, alone
    own = np.repeat(alone, np.diff(np.append(run, windows)))
    begins = own.copy()
    begins[run] = True
    run = np.flatnonzero(begins)
    return run, own[run]


def crowded_keys(rows: DataFrame, cut: Cut) -> np.ndarray:
    """Keys of anchors that a sample of the texts has amid much different text.

    Equal runs of windows need no spreading: each batch settles its own.
    """
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for part in chunks(texts):
                a = find_anchors(cut, texts[part])
                content = pa.array(a.content(np.arange(len(a.key))), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(a.key.view(np.int64)), content], ["key", "content"])

    often = (rows.select("text").sample(SAMPLE, 1).mapInArrow(named, "key long, content binary")
             .select("key", F.xxhash64("content").alias("content")).distinct()
             .groupBy("key").agg(F.count("content").alias("n")).where(F.col("n") >= CROWD))
    return np.array([r["key"] for r in often.collect()], np.int64).view(np.uint64)


def repeated_keys(rows: DataFrame, cut: Cut, across: bool) -> DataFrame:
    """Per ``row_id``, the anchor keys (``keys``) that occur elsewhere too;
    with ``across`` in another text.

    Keys travel in lists, both to where they are compared and back to where a
    text's keys are gathered. A row for each text from each task that knows
    some of its keys would be as many rows as keys on a large corpus.
    """
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "settled", "keys", "rows"]

    # A key travels as its lower half; the bucket stands for more of its bits.
    # Keys that are alike by chance only bring more windows to compare.
    def lists(values: np.ndarray, cuts: np.ndarray, kind: type) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values.astype(kind)))

    def deal(place: np.ndarray, key: np.ndarray, row: np.ndarray, settled: bool) -> pa.RecordBatch:
        bucket = (mixed(place) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        found, at = np.unique(bucket[order], return_index=True)
        cuts = np.append(at, len(order))
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(np.full(len(found), settled)),
             lists(key[order], cuts, np.int32), lists(row[order], cuts, np.int64)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = text_bytes(batch.column("text")), np.asarray(batch.column("row_id")).view(np.uint64)
            parts = [(a.key, ids[part][a.row]) for part in chunks(texts) for a in [find_anchors(cut, texts[part])]]
            key, row = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.uint64),) * 2
            if across:  # one of each key and text is enough
                _, one = np.unique(key ^ mixed(row), return_index=True)
                one.sort()
                key, row = key[one], row[one]
            order = np.argsort(key)
            new = np.ones(len(key), bool)
            new[1:] = key[order[1:]] != key[order[:-1]]
            first, again = np.zeros(len(key), bool), np.zeros(len(key), bool)
            first[order[new]] = True
            again[order] = ~new | np.append(~new[1:], False)[:len(key)]
            # A key that the batch has twice is settled; one of it is sent on.
            yield deal(key[first], key[first], row[first], False)
            yield deal(row[again], key[again], row[again], True)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            settled = batch.column("settled")
            yield batch.filter(settled)  # these have the bucket of their text
            part = batch.filter(pc.invert(settled))
            key, row = (np.asarray(part.column(c).flatten()) for c in ("keys", "rows"))
            bucket = np.repeat(np.asarray(part.column("bucket")).astype(np.int64), np.asarray(pc.list_value_length(part.column("keys"))))
            held.append((bucket << 32 | key.view(np.uint32), row))
        if held:
            key, row = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(key)
            same = key[order[1:]] == key[order[:-1]]
            order = order[np.append(same, False) | np.insert(same, 0, False)] if len(key) else order
            order = order[np.argsort(row[order])]  # a text's keys together: equal numbers in a row take little space
            yield deal(row[order].view(np.uint64), key[order], row[order], True)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.asarray(batch.column(c).flatten()) for c in ("keys", "rows")] for batch in batches]
        if held:
            key, row = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((key, row))
            key, row = key[order], row[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
            key, row = key[new], row[new]
            found, at = np.unique(row, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), lists(key, np.append(at, len(key)), np.int32)], ["row_id", "keys"])

    shape = "bucket int, settled boolean, keys array<int>, rows array<long>"
    return (rows.select("row_id", "text").mapInArrow(send, shape)
            .repartition("bucket").mapInArrow(match, shape)
            .repartition("bucket").mapInArrow(gather, "row_id long, keys array<int>"))


def repeated_spans(rows: DataFrame, find: CrowdedCut, compare: Compare, width: int, across: bool) -> DataFrame:
    """Per ``row_id``, the spans that repeated windows of ``width`` cover.

    A span is a long: its start times 2**31 plus its length. ``across`` counts
    only repeats of a document with a smaller id; else any other place counts.
    """
    shape = "key long, row_id long, doc_id long, start long, windows long, content binary"
    names = [x.split()[0] for x in shape.split(", ")]
    crowded = crowded_keys(rows, lambda texts: find(texts, np.empty(0, np.uint64)))

    def cut(texts: list[bytes]) -> Anchors:
        return find(texts, crowded)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, known = text_bytes(batch.column("text")), batch.column("keys")
            ids, docs = (np.asarray(batch.column(c)) for c in ("row_id", "doc_id"))
            for part in chunks(texts):
                a = find_anchors(cut, texts[part])
                left = np.asarray(known.slice(part.start, part.stop - part.start).flatten())
                chosen = np.flatnonzero(np.isin(a.key.astype(np.int32), left))
                content = pa.array(a.content(chosen), pa.binary())
                doc, row, key = docs[part][a.row[chosen]], ids[part][a.row[chosen]], a.key[chosen].view(np.int64)
                start, windows = a.start[chosen], a.windows[chosen]
                alike = np.asarray(content.dictionary_encode().indices)
                order = np.lexsort((doc, alike))
                first = np.ones(len(order), bool)
                first[1:] = alike[order[1:]] != alike[order[:-1]]
                group = np.cumsum(first) - 1
                settled = np.zeros(len(order), bool)
                if across:
                    settled[order] = doc[order] > doc[order[first]][group]
                else:
                    settled[order] = np.bincount(group)[group] > 1 if len(group) else False
                witness = np.zeros(len(order), bool)
                witness[order[first]] = True
                sent = np.flatnonzero(~settled | witness)
                done = np.flatnonzero(settled)
                # Runs of settled windows that follow one another go on as one.
                place = a.row[chosen][done]
                joined = np.zeros(len(done), bool)
                joined[1:] = (place[1:] == place[:-1]) & (start[done[1:]] == (start + windows)[done[:-1]])
                head = np.flatnonzero(~joined)
                total = np.add.reduceat(windows[done], head) if len(head) else head
                done = done[head]
                for rows_, keys, count, what in (
                        (sent, key[sent], windows[sent], content.take(pa.array(sent))),
                        (done, row[done] + start[done], total, pa.nulls(len(done), pa.binary()))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(row[rows_]), pa.array(doc[rows_]), pa.array(start[rows_], pa.int64()),
                         pa.array(count, pa.int64()), what], names)

    def spans(row: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(row), pa.array((start << 31) + windows + width - 1)], ["row_id", "span"])

    def solve(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        key, row, doc, start, windows = (table.column(c).to_numpy() for c in names[:5])
        flags = compare(key, table.column("content").to_pylist(), windows, doc)
        run = np.repeat(np.arange(len(row)), windows)
        turn = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        # Repeated windows that follow one another form one span.
        begins = flags & ~(np.insert(flags[:-1], 0, False) & (turn > 0))
        at = np.flatnonzero(begins)
        length = np.add.reduceat(flags, at, dtype=np.int64) if len(at) else at
        return spans(row[run[at]], start[run[at]] + turn[at], length)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            settled = np.asarray(batch.column("content").is_null())
            if settled.any():
                done = batch.filter(pa.array(settled))
                yield spans(*(np.asarray(done.column(c)).astype(np.int64) for c in ("row_id", "start", "windows")))
            batch = batch.filter(pa.array(~settled))
            for at in range(0, len(batch), STEP_ROWS):
                part = batch.slice(at, STEP_ROWS)
                held.append(part)
                size += 8 * len(part) + pc.sum(pc.binary_length(part.column("content"))).as_py()
                key = np.asarray(part.column("key"))
                if size >= BLOCK_BYTES and key[0] != key[-1]:
                    # Keys come in order: all but the last one are complete.
                    whole = int(np.searchsorted(key, key[-1]))
                    held[-1] = part.slice(0, whole)
                    yield solve(held)
                    held, size = [part.slice(whole)], 0
        if held:
            yield solve(held)

    known = rows.join(repeated_keys(rows, cut, across), "row_id")
    return (known.mapInArrow(send, shape).repartition("key").sortWithinPartitions("key")
            .mapInArrow(receive, "row_id long, span long")
            .groupBy("row_id").agg(F.collect_list("span").alias("spans")))


def covered(spans: list[int] | None, size: int) -> np.ndarray:
    """A flag for each place of a text that some span covers."""
    depth = np.zeros(size + 1, np.int64)
    s = np.array(spans or [], np.int64)
    np.add.at(depth, s >> 31, 1)
    np.add.at(depth, (s >> 31) + (s & (1 << 31) - 1), -1)
    return np.cumsum(depth[:-1]) > 0
