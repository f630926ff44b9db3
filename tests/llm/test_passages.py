"""Passages that stand earlier, against plain Python.  Texts are made up."""

import random
import re

from emporium.llm.passages import repeated_passages, without_passages

SCHEMA = "doc_id long, text string, key string, passages string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        words = words_of(text)
        gone = set()
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            if run in seen:
                gone.update(range(i, i + length))
            seen.add(run)
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(rng):
    vocabulary = ["a", "b", "né", "日本", "x.", "X.", "\x00", "long" * 20] + [f"w{i}" for i in range(300)]
    prose = lambda n, k=None: rng.choices(vocabulary[:k], k=n)
    shared = [prose(n) for n in (19, 20, 21, 40, 200)]
    texts = ["", " \n", "one", " ".join(shared[4]), "\n".join(shared[4]), "a " * 300, "a b " * 100, " ".join(prose(400, 2))]
    for _ in range(80):
        a, b = rng.choice(shared), rng.choice(shared)
        texts.append(" ".join(prose(rng.randint(0, 40)) + a + prose(rng.randint(0, 9)) + b[rng.randint(0, 5):] + prose(rng.randint(0, 30))))
    return [*enumerate(texts, 10)]


def test_removal_equals_plain_python(spark):
    rng = random.Random(6)
    rows = made_up(rng)
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows] + [(5, None, "", "")], SCHEMA).repartition(5)
    for length in (20, 7):
        got = without_passages(docs, length=length)
        assert sorted(map(tuple, got.collect())) == [(5, 0, 0, ""), *plain(rows, length)]


def test_passages_are_whole_and_lead_to_equal_words(spark):
    rng = random.Random(7)
    rows = dict(made_up(rng))
    found = repeated_passages(spark.createDataFrame([(i, t, "", "") for i, t in rows.items()], SCHEMA)).collect()
    assert len(found) > 50
    for r in found:
        own = words_of(rows[r.doc_id])
        for p in r.passages:
            there, n = words_of(rows[p.of.doc_id]), p.end - p.start
            assert n >= 20 and (p.of.doc_id, p.of.first) < (r.doc_id, p.start)
            assert own[p.start:p.end] == there[p.of.first:p.of.first + n]
    one = {r.doc_id: r.passages for r in found}[14]  # the same 200 words as document 13, on lines of their own
    assert [tuple(p) for p in one] == [(0, 200, (13, 0))]


def test_nulls_and_repeated_rows(spark):
    text = " ".join(f"v{i}" for i in range(50))
    rows = [(None, text), (None, text), (1, text), (1, text), (1, text + " more"), (2, None)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_passages(docs).collect())
    assert got == [(0, 50, 0), (0, 50, 0), (1, 50, 50), (1, 50, 50), (1, 51, 50), (2, 0, 0)]
    assert without_passages(docs.limit(0)).count() == 0
