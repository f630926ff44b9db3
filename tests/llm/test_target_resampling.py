"""Resampling against plain Python.  Texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import xxhash

from emporium.llm.ngram_table import Strings, intern
from emporium.llm.target_resampling import drawn_documents, resample


def strings(parts):
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    return Strings(data, np.cumsum(sizes) - sizes, sizes)


def test_hashes_equal_the_library():
    rng = random.Random(3)
    parts = [rng.randbytes(n) for n in range(1, 70) for _ in range(5)]
    assert strings(parts).hashes().tolist() == [xxhash.xxh64_intdigest(p) for p in parts]


def test_slots_tell_all_strings_apart(monkeypatch):
    rng = random.Random(4)
    parts = [bytes(rng.choices(b"ab", k=rng.randint(1, 40))) for _ in range(3000)]
    colliding = lambda self: np.full(len(self.sizes), 14, np.uint64)
    for hashes, some in ((Strings.hashes, parts), (colliding, parts[:200])):
        monkeypatch.setattr(Strings, "hashes", hashes)
        slots, holder = intern(strings(some))
        assert len(set(zip(slots.tolist(), some))) == len(set(slots.tolist())) == len(set(some))
        assert [some[holder[s]] for s in slots] == some


def plain(rows, target, low, high, buckets, percent, least, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(low, high + 1) for i in range(len(words) - n + 1)]
    every = Counter(b for _, text in rows for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    S, T = sum(every.values()), sum(wanted.values())
    out = []
    for doc_id, text in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((every[b] + 1) * (T + buckets)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return [(*r, rank.get(r[0])) for r in out]


def test_draw_equals_plain_python(spark):
    rng = random.Random(8)
    words = ["Tide", "tide", "reef", "Ébène", "7th", "x" * 40, "日本", "shop-floor", "a_b", "\x7fz"]
    texts = [None, "", " .,; ", "word " * 5000] + [rng.choice(" \n,").join(rng.choices(words[rng.randint(0, 5):], k=rng.randint(1, 60))) for _ in range(200)]
    rows = list(enumerate(texts))
    target = [None, "", "tide reef " * 20, "Tide 7th reef"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, rank string, weight int").repartition(3)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for low, high in ((1, 1), (1, 3), (2, 2)):
        got = resample(docs, goal, words=(low, high), buckets=500, percent=30, least_words=20, seed=5)
        assert sorted(map(tuple, got.collect())) == plain(rows, target, low, high, 500, 30, 20, 5)


def test_empty_tables_nulls_and_repeats(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    assert resample(none, none).count() == 0
    rows = [(None, "one two " * 10), (None, "one two " * 10), (1, None)]
    got = resample(spark.createDataFrame(rows, schema), none, percent=100).collect()
    assert drawn_documents(spark.createDataFrame(rows, schema), none, percent=50).collect() == [(None, rows[0][1])] * 2
    assert sorted((r["rank"] or 0, r.n_words) for r in got) == [(0, 0), (1, 20), (2, 20)]
