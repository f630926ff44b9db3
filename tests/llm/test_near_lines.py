"""Similar lines against all pairs.  Texts are made up."""

import os
import random
from urllib.parse import urlparse

from pyspark.sql import functions as F

from emporium.llm import near_lines
from emporium.llm.common import staged
from emporium.llm.near_lines import edit_distance, repeated_lines


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line, edits, letters="abé😀 "):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line[at:at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
    return "".join(line)


def test_distance_within_the_band(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        a = "".join(rng.choices("abé😀", k=rng.randint(0, 30)))
        b = edited(rng, a, rng.randint(0, 5))
        if abs(len(a) - len(b)) <= 2:
            rows.append((a, b))
    df = spark.createDataFrame(rows, "a string, b string")
    for a, b, got in df.select("a", "b", edit_distance(*[F.regexp_extract_all(x, F.lit("(?s)."), F.lit(0)) for x in ("a", "b")], 2)).collect():
        assert min(got, 3) == min(plain_distance(a, b), 3), (a, b, got)


def plain_parts(line):
    words = line.split()
    return words if len(words) >= 5 else list(line) if len(line) >= 20 else None


def alike(a, b):
    a, b = plain_parts(a), plain_parts(b)
    if not a or not b:
        return False
    allowed = min(1 + min(len(a), len(b)) // 10, 8)
    return abs(len(a) - len(b)) <= allowed and plain_distance(a, b) <= allowed


def reworded(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at:at + rng.randint(0, 1)] = rng.choice([[], [rng.choice("abcdefgh") * 3]])
    return " ".join(words)


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(8)
    chars = ["".join(rng.choices("abcdefgh", k=rng.choice([15, 21, 40, 90]))) for _ in range(10)]
    words = [["".join(rng.choices("abcdefgh", k=2)) for _ in range(rng.choice([5, 9, 12, 31, 64, 100]))] for _ in range(20)]
    long_ = (words[3] * 1100)[:1100]

    def line():
        if rng.random() < 0.3:
            return edited(rng, rng.choice(chars), rng.choice([0, 1, 2, 3, 5, 9]), "abc")
        return reworded(rng, rng.choice(words), rng.choice([0, 1, 2, 3, 4, 5, 7, 8, 9]))
    texts = [None, "", "\n\n"] + ["\n".join(line() for _ in range(6)) for _ in range(40)]
    texts += [" ".join(long_), reworded(rng, long_, 6), reworded(rng, long_, 30)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, lines string")
    seen, want = [], {}
    for i, text in enumerate(texts):
        equal, similar, n = [], [], 0
        for place, own in enumerate((text or "").split("\n")):
            if own.strip():
                n += 1
                if own in seen:
                    equal.append(place)
                elif any(alike(x, own) for x in seen):
                    similar.append(place)
                seen.append(own)
        want[i] = (n, equal, similar)
    assert sum(len(w[2]) for w in want.values()) > 50
    got = {r.doc_id: (r.n_lines, r.equal, r.similar) for r in repeated_lines(docs).collect()}
    assert got == want
    assert repeated_lines(docs.limit(0)).count() == 0


def test_unrelated_lines_leave_little_on_disk(spark, monkeypatch):
    rng = random.Random(5)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(2000)]
    stored = []

    def measured(df, name):
        out = staged(df, name)
        stored.extend(os.path.getsize(urlparse(path).path) for path in out.inputFiles())
        return out

    monkeypatch.setattr(near_lines, "staged", measured)
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").withColumn("doc_id", F.col("line_no")).coalesce(1)
    assert near_lines.similar_lines(rows).count() == 0
    assert sum(stored) < sum(map(len, lines))
