"""Importance resampling against a plain count of the same features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from careops.llm import importance

rnd = random.Random(3)
WORDS = ["the", "Of", "é", "Straße", "x9", "日本", "zeta", "a"]
#: Made-up texts with separators of all kinds, copies, nulls and one text longer than a part.
TEXTS = [None, "", " .,; ", "one", "É\x7fÉ A_b"] + [" ,.\n\x00-"[rnd.randrange(6)].join(rnd.choices(WORDS, k=rnd.randrange(60))) for _ in range(150)] + ["same words here " * 8] * 30


def features(text, most):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in range(1, most + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("most", [1, 3])
def test_draw_equals_a_plain_count(spark, most):
    target = ["zeta zeta x9", None, "the a zeta"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, rank string")
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, most=most).collect()
    s, t = (Counter(b for x in texts for b in features(x, most)[1]) for texts in (TEXTS, target))
    size_s, size_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (size_s + 10000) / ((s[b] + 1) * (size_t + 10000))))
    rows = {}
    for i, text in enumerate(TEXTS):
        words, found = features(text, most)
        weight = math.floor(sum(map(gain, found)) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[:len(able) * 30 // 100], 1):
        rows[i][4] = rank
    assert {r["id"]: list(r[1:]) for r in got} == rows and len(got) == len(TEXTS)


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(rnd.choices(WORDS, k=500)).encode()
    whole = [sorted(run for _, runs in importance.hashed_runs(text, 3) for run in runs)]
    monkeypatch.setattr(importance, "PART_BYTES", 7)
    parts = list(importance.hashed_runs(text, 3))
    assert len(parts) > 50 and [sorted(run for _, runs in parts for run in runs)] == whole
    assert sum(n for n, _ in parts) == 500


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "word " * 30), (None, "word " * 30), (1, "word " * 30), (1, None)], "doc_id long, text string")
    none = docs.where("false")
    got = importance.resample(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert importance.resample(none, docs).count() == 0
