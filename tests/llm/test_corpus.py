"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from rentlane.llm import contamination, exact, labelled_urls, lines, packing, phrases, quality, repeats, simhash, substrings, toxicity, urls
from tests.llm.held_out_urls import ORDINARY, UNWANTED

# The extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, key long, row_id string, length int, score double, lang string"
SPACE = "[\x20\x09-\x0d]"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", None, 0.5, None) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared lines and passages, long
    runs of one word, null and blank texts, a missing id."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeéñ你") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choice(words) + pick.choice(["", "", ",", ".\n"]) for _ in range(n))
    passage, line = prose(60).replace("\n", " "), "Shared Line of the site"
    texts = [prose(pick.randint(1, 150)) for _ in range(60)]
    texts += [t + f"\n {line.upper() if i % 2 else line}\t" for i, t in enumerate(texts[:15])]
    texts += [f"{prose(10)} {passage} {prose(9)}" for _ in range(12)]
    texts += [texts[0], texts[0], texts[1] + "  ", texts[2].replace(" ", "\t"), None, "", None, " \n ", "x" * 400, "no " * 300, prose(9000)]
    found = list(enumerate(texts))
    pick.shuffle(found)
    return [*found, (None, texts[3])]


def as_text(rows):
    return {i: t or "" for i, t in rows}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    order = lambda i: (i is None, i or 0)
    for i, t in as_text(rows).items():
        groups[re.sub(SPACE, "", t)].append((-len(t), order(i), i))
    want = {i: (min(g)[2], len(g), i == min(g)[2], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for *_, i in g}
    got = exact.duplicate_groups(table(spark, rows)).drop("row_id").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)


def test_cuckoo_index_inserts_deletes_and_grows():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 30000).astype(np.uint64)
    index = exact.CuckooIndex(buckets=64)
    for part in np.array_split(keys[:20000], 7):
        index.insert(part)
    assert index.contains(keys[:20000]).all() and len(index.table) > 64
    assert index.contains(keys[20000:]).mean() < 0.01
    index.delete(keys[:5000])
    assert index.contains(keys[5000:20000]).all() and index.contains(keys[:5000]).mean() < 0.01


def test_incoming_repeats_of_a_live_corpus(spark):
    digest = lambda *rows: exact.digests(table(spark, rows))
    live, gone = digest((1, "a b"), (2, "c"), (3, "d")), digest((2, "c"))
    got = exact.repeats_of_live(digest((10, "ab"), (11, "c"), (12, "e"), (13, "e")), live, gone)
    assert [r.doc_id for r in got.collect()] == [10]


def test_shared_lines(spark, rows):
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    got = lines.drop_shared_lines(table(spark, rows), min_documents=10, filter_bits=1 << 16).collect()
    assert len(got) == len(rows) and sum(r.n_dropped for r in got) >= 15
    texts = as_text(rows)
    for r in got:
        whole = texts[r.doc_id].split("\n")
        kept = [x for x in whole if not key(x) or seen[key(x)] < 10]
        assert (r.n_lines, r.n_dropped, r.kept_text) == (len(whole), len(whole) - len(kept), "\n".join(kept))
        assert r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest()


def test_rarer_lines_stay_when_the_filter_is_full(spark):
    """Made-up lines: so many are shared that the filter also holds some of those that two documents have."""
    common = [f"common {i}" for i in range(20_000)]
    texts = [(i // 2 or None, "\n".join([f"rare {i // 2} {n}" for n in range(300)] + ["", *common])) for i in range(12)]
    got = lines.drop_shared_lines(table(spark, texts), min_documents=10, filter_bits=1 << 16)
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept_text) for r in got.collect()) == sorted(
        (i or 0, len(common), t[:t.index("\ncommon")]) for i, t in texts)


def test_texts_are_not_shuffled_to_drop_their_shared_lines(spark, rows):
    got = lines.drop_shared_lines(spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string"))
    assert "Exchange hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()


def test_packing_places_every_token_once(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(path)
    texts = [*rows, (500, "<|endoftext|> ends\n\n  a text "), (501, "it's 42 \u2028 x"),
             (502, " " * 1_000_000), (503, "\n" * 1_000_000), (504, "a b" + " \n" * 500_000 + "<|endoftext|> c")]
    got = packing.pack(table(spark, texts), length=128, tokenizer_file=path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in as_text(texts).items():
        ids, at = np.array([*encoder.encode(t, add_special_tokens=False).ids, 0], "<u4"), 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 128 or n == 0
            at += r.length
        assert at == len(ids)
    for s in sequences.values():
        at = 0
        for r in sorted(s, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128


def test_plan_is_close_to_the_fewest_sequences():
    pick = random.Random(5)
    for _ in range(20):
        counts = {pick.randint(1, 100): pick.randint(1, 50) for _ in range(30)}
        plan = packing.plan_sequences(counts, 100)
        used = {first + turn // each for n, first, each, turn in _placed(plan, counts)}
        assert len(used) <= 1.25 * sum(n * c for n, c in counts.items()) / 100 + 2 or len(used) <= sum(
            c for n, c in counts.items() if n > 50) + 1


def _placed(plan, counts):
    by_length = defaultdict(list)
    for n, rank, first, each, _ in plan:
        by_length[n].append((rank, first, each))
    for n, parts in by_length.items():
        parts.sort()
        for (rank, first, each), (end, *_) in zip(parts, [*parts[1:], (counts[n],)]):
            yield from ((n, first, each, turn) for turn in range(end - rank))


def test_near_duplicates(spark, rows):
    def fingerprint(text):
        words = [w for w in re.split(SPACE + "+", lower(text)) if w]
        if not words:
            return 0
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    some = [r for r in rows if r[0] is not None]
    prints = {i: fingerprint(t) for i, t in as_text(some).items()}
    root = {i: i for i in prints}
    for _ in range(4):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    got = simhash.near_duplicates(table(spark, some), 3, 2).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert len(simhash.near_duplicates(table(spark, rows)).collect()) == len(rows)


def test_links_with_large_blocks_dealt_out_again(spark):
    pick = random.Random(2)
    centre = pick.getrandbits(63)
    prints = sorted({centre ^ sum(1 << b for b in pick.sample(range(63), pick.randint(0, 5))) for _ in range(600)})
    frame = spark.createDataFrame([(p, p) for p in prints], "fingerprint long, node long")
    from rentlane.llm.components import components
    got = {r.node: r.component for r in components(simhash.close_links(frame, 2, block_members=40)).collect()}
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (a ^ b).bit_count() <= 2)
            changed |= low < root[a]
            root[a] = low
    assert {p: got.get(p, p) for p in prints} == root


def test_repeated_substrings(spark, rows):
    texts = sorted(((10**9 if i is None else i), (t or "").encode(), i) for i, t in rows)
    first = {}
    for i, t, _ in texts:
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    want = {}
    for i, t, real in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[real] = (len(t), len(t) - len(kept), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = substrings.drop_repeated_substrings(table(spark, rows)).drop("kept").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)


@pytest.mark.parametrize("width", [5, 35])
def test_repeated_phrases(spark, rows, width):
    split = {i: [w for w in re.split(SPACE + "+", t) if w] for i, t in as_text(rows).items()}
    seen = Counter(tuple(w[p:p + width]) for w in split.values() for p in range(len(w) - width + 1))
    got = phrases.drop_repeated_phrases(table(spark, rows), width).collect()
    assert len(got) == len(rows)
    for r in got:
        words = split[r.doc_id]
        gone = {p + k for p in range(len(words) - width + 1) if seen[tuple(words[p:p + width])] > 1 for k in range(width)}
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words), len(gone), kept)


@pytest.mark.parametrize("unit", ["bytes", "words"])
def test_common_heading_does_not_gather_its_texts(spark, unit):
    """Texts of their own under one heading, shorter than a window; the last
    ten are there twice."""
    count = 20000
    if unit == "bytes":
        heading, width, across = "Minutes of the weekly meeting, present: ", 50, True
        find = lambda texts, crowded: substrings.byte_anchors(texts, width, crowded)
        compare = lambda key, contents, windows, doc: substrings.in_smaller_document(contents, windows, doc, width)
        drop = substrings.drop_repeated_substrings
    else:
        heading, width, across = " ".join(f"heading{i}" for i in range(30)) + " ", 35, False
        find = lambda texts, crowded: phrases.symbol_anchors(texts, width, crowded)
        compare = lambda key, contents, windows, doc: phrases.repeated_in_block(key, contents, windows)
        drop = phrases.drop_repeated_phrases

    def few(key, contents, windows, doc):
        if np.unique(key, return_counts=True)[1].max() > 1000:
            raise ValueError("one key has too many rows")
        return compare(key, contents, windows, doc)

    own = lambda i: " ".join(f"{i:05d}{j}" for j in range(8))
    docs = table(spark, [(i, heading + own(min(i, i - (i >= count) * 10))) for i in range(count + 10)])
    spans = repeats.repeated_spans(substrings.with_row_id(docs), find, few, width, across)
    assert spans.count() == (10 if across else 20)
    removed = {r.doc_id for r in drop(docs).where("n_removed > 0").select("doc_id").collect()}
    assert removed == set(range(count if across else count - 10, count + 10))


def labelled(spark, bad):
    """Made-up documents of two kinds, with labels for most."""
    pick = random.Random(11)
    words = ["".join(pick.choice("aeinorst") for _ in range(5)) for _ in range(300)]
    docs, labels = [(None, None), (900, ""), (901, None)], [(None, 1), (902, 1), (0, None)]
    for i in range(600):
        text = [pick.choice(words) for _ in range(60)]
        docs.append((i, bad(text, pick) if i % 4 == 0 else " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    return table(spark, docs), labels


def test_toxicity_on_held_out_rows(spark):
    insults = ["fool", "dolt", "oaf"]  # made up for the test
    docs, labels = labelled(spark, lambda text, pick: " ".join(text[:30] + pick.choices(insults, k=3) + text[30:]))
    frame = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.toxicity(docs, frame).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in got if r.doc_id is not None)
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95
    assert {r.score for r in toxicity.toxicity(docs, frame.limit(0)).collect()} == {0.5}


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark, lambda text, pick: " ".join(w.upper() + "!!" for w in text))
    frame = spark.createDataFrame([(i, None if y is None else 1 - y) for i, y in labels], "doc_id long, quality int")
    got = quality.quality(docs, frame).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held]) > 0.95
    assert {r.score for r in quality.quality(docs, frame.limit(0)).collect()} == {0.5}


def test_benchmark_leaks(spark):
    pick = random.Random(4)
    prose = lambda n: " ".join("".join(pick.choice("aeinorst") for _ in range(4)) for _ in range(n))
    items = [(i, f"{prose(pick.randint(8, 40))}. {prose(6)}.") for i in range(30)] + [(90, None), (91, " ")]
    docs = [(i, f"{prose(200)} {items[i][1]} {prose(100)}") for i in range(10)]
    docs += [(i, prose(300)) for i in range(10, 20)] + [(20, None), (21, ""), (22, items[3][1].upper()), (22, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_leaks(table(spark, docs), benchmark).collect()}
    assert got == {(i, i) for i in range(10)} | {(22, 3)}
    assert contamination.find_leaks(table(spark, docs), benchmark.limit(0)).isEmpty()


def test_leak_scores_do_not_depend_on_the_size_of_an_index(spark, monkeypatch):
    pick = random.Random(6)
    prose = lambda n: " ".join("".join(pick.choice("aeinorst") for _ in range(2)) for _ in range(n))
    items = [(i, f"{prose(pick.randint(20, 40))}. {prose(6)}.") for i in range(40)]
    docs = table(spark, [(i, f"{prose(50)} {t[12:]} {prose(50)}") for i, t in items])  # without the first words
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = lambda: {(r.doc_id, r.item_id): (round(r.score, 4), r.item_overlap)
                     for r in contamination.find_leaks(docs, benchmark).collect()}
    whole = leaks()
    monkeypatch.setattr(contamination, "INDEX_BYTES", 1000)
    assert len(whole) > 10 and leaks() == whole


def test_url_rules_and_classifier(spark):
    pages = [(1, "http://A.Example.NET/en/1?x=/de/"), (2, "https://x.net/"), (3, "https://x.net"), (4, None), (5, "net/"),
             (6, "http://a.example.com/de/2#top"), (7, "http://b.org/fr/"), (8, "http://casino-pills.example.org/en/win"),
             (9, "http://university.example.org/en/courses"), (10, "ftp://notnet/x://y"), (10, "http://b.org?/fr/")]
    frame = spark.createDataFrame([(i, u, "x", "y") for i, u in pages], "page_id long, url string, host string, html string")
    got = sorted((tuple(r)[:5] for r in urls.judge(frame, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"],
                                                   urls.labelled_urls(spark)).collect()), key=str)
    by_id = {r[0]: r[1:] for r in got}
    assert len(got) == len(pages)
    assert by_id[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert by_id[2] == ("x.net", "/", "net/", "block") and by_id[3][:3] == ("x.net", "", None)
    assert by_id[4][:3] == ("", "", None) == by_id[5][:3]
    assert by_id[6][2:] == ("example.com/de/", "block") and by_id[7][2:] == ("org/fr/", "allow")
    assert by_id[8][2:] == (None, "block") and by_id[9][2:] == (None, "allow")
    assert {r[1:4] for r in got if r[0] == 10} == {("notnet", "/x://y", None), ("b.org", "", None)}


def test_url_classifier_on_held_out_addresses(spark):
    pages = [*enumerate(ORDINARY), *enumerate(UNWANTED, 1000)]
    assert not {u for _, u in pages} & {*labelled_urls.ALLOWED, *labelled_urls.BLOCKED}
    got = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), [], [], urls.labelled_urls(spark)).collect()
    blocked = {r.page_id for r in got if r.verdict == "block"}
    assert sum(i < 1000 for i in blocked) <= 1 and sum(i >= 1000 for i in blocked) >= 28


@pytest.mark.parametrize("run", [
    exact.duplicate_groups, lines.drop_shared_lines, packing.pack, simhash.near_duplicates,
    substrings.drop_repeated_substrings, phrases.drop_repeated_phrases])
def test_empty_tables(spark, run):
    assert run(table(spark, [(1, "x")]).limit(0)).isEmpty()


def test_pipeline_stages_keep_the_columns(spark, rows, scratch_dir):
    root = os.path.join(scratch_dir, "corpus")
    docs = table(spark, [*rows, rows[5]])
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "never seen in any text of this table")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns, name
    distinct = {re.sub(SPACE, "", t or "") for _, t in rows}
    assert 0 < kept.count() <= len(distinct)
    assert corpus_pipeline.run(spark, root).select("doc_id", "piece").count() > 0
