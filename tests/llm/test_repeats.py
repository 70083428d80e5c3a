"""Repeated passages and bytes, and copies, against plain counting over made-up rows."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from careops.llm import byte_repeats, exact_copies, near_copies, passages, recurrence

SCHEMA = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "a"), (904, "b " * 300), (None, "x y z"), (None, "x y z")]


def made_up(seed, letters, count, longest):
    rnd = random.Random(seed)
    base = [rnd.choice(letters) for _ in range(longest)]
    rows = []
    for i in range(count):
        words = list(base) if i % 3 == 0 else [rnd.choice(letters) for _ in range(rnd.randrange(longest))]
        if words:
            words[rnd.randrange(len(words))] = rnd.choice(["X", "yy", "é"])
        rows.append((i, rnd.choice([" ", "  ", "\n"]).join(words)))
    return rows + ODD


def removed(parts, size):
    """Which places lie in a stretch of ``size`` parts that occurs more than once."""
    seen = Counter(tuple(p[i:i + size]) for p in parts for i in range(len(p) - size + 1))
    for p in parts:
        gone = [False] * len(p)
        for i in range(len(p) - size + 1):
            if seen[tuple(p[i:i + size])] > 1:
                gone[i:i + size] = [True] * size
        yield gone


@pytest.mark.parametrize("window", [1, 4])
def test_passages(spark, window):
    rows = made_up(1, "abcd", 60, 25)
    parts = [re.findall("[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    want = sorted((str(i), " ".join(w for w, g in zip(p, gone) if not g), len(p), sum(gone))
                  for (i, _), p, gone in zip(rows, parts, removed(parts, window)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = passages.remove_repeated_passages(docs, window=window, blocks=3).collect()
    assert sorted((str(r["doc_id"]), r["kept_text"], r["n_words"], r["n_removed"]) for r in got) == want
    assert all(sum(b - a for a, b in r["spans"]) == r["n_removed"] for r in got)


@pytest.mark.parametrize("length", [16, 21])
def test_bytes(spark, length):
    rows = made_up(2, "ab", 60, 40)
    parts = [(t or "").encode() for _, t in rows]
    want = sorted((str(i), bytes(b for b, g in zip(p, gone) if not g), len(p), sum(gone))
                  for (i, _), p, gone in zip(rows, parts, removed(parts, length)))
    got = byte_repeats.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=length, blocks=3).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"]), r["n_bytes"], r["n_removed"]) for r in got) == want


def test_judging_bytes_does_not_depend_on_the_order_of_posts():
    def post(block, anchors, runs):
        keys = recurrence.planes(np.array(anchors, np.uint64)) + np.array(runs, np.uint64).tobytes()
        return {"block": block, "slice": 0, "posted": keys + np.packbits(np.zeros(len(runs), bool)).tobytes()}

    posts = [post(0, [5, 5], [1, 2]), post(1, [5, 7], [1, 3]), post(2, [5], [1])]
    want = {0: bytes([byte_repeats.SHOW, byte_repeats.ASK]), 1: bytes([byte_repeats.ALL, byte_repeats.NONE]), 2: bytes([byte_repeats.ALL])}
    for order in itertools.permutations(posts):
        judged = byte_repeats._judge(pa.Table.from_pylist(list(order)))
        assert dict(zip(judged["block"].to_pylist(), judged["posted"].to_pylist())) == want


def test_exact_copies(spark):
    rows = [(i, "abC" * (i % 7) + "É" * (i % 3)) for i in range(60)] + [(100 + i, "x" * i) for i in range(20)] + [(200 + i, "X" * i) for i in range(20)] + ODD
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(-1 if i is None else i)
    want = sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = exact_copies.mark_copies(docs).collect()
    none = lambda i: -1 if i is None else i
    assert sorted((none(r["id"]), none(r["keep_id"]), r["group_size"], r["kept"]) for r in got) == want
    assert exact_copies.drop_copies(docs).count() == len(groups)


def test_long_texts_are_named_from_many_blocks(spark):
    rows = [(0, "a" * 100 + "b"), (1, "a" * 100 + "c"), (2, "a" * 100 + "b"), (3, "a" * 101)]
    docs = spark.createDataFrame(rows, SCHEMA)
    names = exact_copies.name_texts(docs, docs["text"], [docs["doc_id"]], block_bytes=8).collect()
    by_id = {r["doc_id"]: r["name"] for r in names}
    assert by_id[0] == by_id[2] and len(set(by_id.values())) == 3


@pytest.mark.parametrize("shingle, percent, part", [(4, 85, 2000), (2, 70, 10)])
def test_near_copies(spark, shingle, percent, part):
    rows = [r for r in made_up(3, "abcdefgh", 90, 40) if r[0] is not None]
    rows += [(1000 + i, t) for i, t in rows[:12]]
    sets = {}
    for i, t in rows:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
    label = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    got = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA), shingle=shingle, percent=percent, blocks=3, part=part).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert {r["id"]: r["n_links"] for r in got} == {i: sum(i in pair for pair in links) for i in sets}
    assert max(sum(i in pair for pair in links) for i in sets) > 2


@pytest.mark.parametrize("lookup", [0, 16, 10**9])
def test_partners_by_lookup_and_by_reading(monkeypatch, lookup):
    monkeypatch.setattr(near_copies, "LOOKUP", lookup)
    rnd = random.Random(5)
    base = range(40)
    sets = [set(rnd.sample(base, rnd.randrange(30, 41))) | {100 + rnd.randrange(30) for _ in range(rnd.randrange(4))} for _ in range(80)]
    sets += [set(rnd.sample(range(200), 12)) for _ in range(40)]
    sizes, copies = np.array([len(s) for s in sets]), np.arange(1, len(sets) + 1)
    similar = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    for side in (None, np.arange(len(sets)) % 2):
        linked, _ = near_copies.search([np.array(sorted(s), np.uint64) for s in sets], sizes, copies, 75, side)
        assert linked.tolist() == [sum(int(copies[j]) for j, b in enumerate(sets) if i != j and similar(a, b) and (side is None or side[i] != side[j]))
                                   for i, a in enumerate(sets)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(none).count() == 0
    assert byte_repeats.remove_repeated_bytes(none).count() == 0
    assert exact_copies.mark_copies(none).count() == 0
    assert near_copies.near_copies(none).count() == 0


def test_posted_keys_come_back():
    keys = np.sort(np.array([0, 1, 1, 2**63, 2**64 - 1, 77, 77, 77], np.uint64))
    opened = [recurrence.opened(v) for v in recurrence.post(0, keys, 3)["posted"].to_pylist()]
    assert np.concatenate([k for k, _ in opened]).tolist() == [0, 1, 77, 2**63, 2**64 - 1]
    assert np.concatenate([twice for _, twice in opened]).tolist() == [False, True, True, False, False]


def test_one_row_of_each_group_stays(spark):
    one, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(1, one, 0), (2, one + " more", 0), (2, other, 0), (3, "its own text here", 0), (3, "its own text here", 1), (None, one, 0),
                                  (4, None, 0), (4, None, 0), (5, "", 0)], "doc_id long, text string, part int")
    got = near_copies.drop_near_copies(docs).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == [(1, one), (2, other), (3, "its own text here"), (4, ""), (4, ""), (5, "")]
