"""Repeated strings against a count of all strings.  Texts are made up."""

import random
from collections import Counter

import numpy as np

from emporium.llm.repeats import without_repeats
from emporium.llm.suffixes import repeated_starts, suffix_order


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int(np.sum(np.diff(gone, prepend=False) & gone))
        yield len(d), int(gone.sum()), runs, bytes(np.frombuffer(d, np.uint8)[~gone])


def test_suffix_order_and_repeated_starts():
    rng = random.Random(1)
    for _ in range(150):
        parts = [bytes(rng.choices(rng.choice([b"ab", b"abc", b"a"]), k=rng.randint(0, 60))) for _ in range(rng.randint(1, 6))]
        parts += [parts[0][3:30], b"x" + parts[0]]
        text = b"\x01".join(parts) + b"\x00"
        assert suffix_order(np.frombuffer(text, np.uint8), len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        n = rng.choice([1, 3, 8, 20])
        seen = Counter(p[i:i + n] for p in parts for i in range(len(p) - n + 1))
        assert [x.tolist() for x in repeated_starts(parts, n)] == [
            [seen[p[i:i + n]] > 1 for i in range(len(p) - n + 1)] for p in parts]


def test_removal_equals_plain_count(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choices("abcdefgh é😀\n", k=n))
    shared = [prose(n) for n in (150, 190, 210, 400, 1500)]
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "ab " * 2000, shared[4], shared[4]]
    texts += [prose(rng.randint(0, 500)) + rng.choice(shared) + prose(rng.randint(0, 300)) + rng.choice(shared)[rng.randint(0, 99):]
              for _ in range(60)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(7, shared[4], "clash", "clash"), (None, prose(300), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, spans string").repartition(5)
    got = without_repeats(docs).collect()
    want = [(r[0], *m) for r, m in zip(rows, plain([r[1] for r in rows], 200))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    crowded = without_repeats(docs, crowd=3, shard_bytes=2000).collect()
    assert sorted(map(str, map(tuple, crowded))) == sorted(map(str, want))
    assert without_repeats(docs.limit(0)).count() == 0
