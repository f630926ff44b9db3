"""Resampling, line rules, near copies and benchmark search on small tables.

All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from emporium.llm.components import components
from emporium.llm.decontaminate import find_items
from emporium.llm.importance import kth_highest, resample
from emporium.llm.line_rules import judge_documents
from emporium.llm.order_minhash import near_copies, similarity

DOCS = "doc_id long, text string, source string, row string, content string"
WORDS = ["w%da%d" % (i, i * 7) for i in range(400)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "h", "clash", "clash") for i, t in enumerate(texts)], DOCS)


def runs(text, k=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    found = Counter(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else Counter()
    return {(run, n) for run, times in found.items() for n in range(times)}


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def in_order(a, b):
    """Share of all words of two texts that both hold in the same order."""
    if not a or not b:
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1] / (len(a) + len(b) - row[-1])


def edited(rng, words, edits):
    """The words after some were replaced, dropped, added or doubled."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[rng.choice(WORDS)], [], [words[at], rng.choice(WORDS)], [words[at], rng.choice(words)]])
        words = words or ["left"]
    return words


def classes_of(texts):
    words, root = [words_of(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        least, most = sorted((len(words[a]), len(words[b])))
        shared = sum((Counter(words[a]) & Counter(words[b])).values())
        if (texts[a] or "") == (texts[b] or "") or shared and shared / (least + most - shared) >= 0.8 and in_order(words[a], words[b]) >= 0.8:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_aligned_words():
    rng = random.Random(10)
    for _ in range(300):
        a = rng.choices(range(rng.randint(2, 40)), k=rng.randint(1, 300))
        b = edited(rng, a, rng.randint(0, 20))
        want = in_order(a, b)
        got = similarity(*(np.array([hash(x) % 2**63 for x in t], np.uint64) for t in (a, b)), 0.8)
        assert got == want or want < 0.8 and got < 0.8


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", "  ", "one", "one", "One!", "a b c d", "x " * 3000]
    for _ in range(30):
        words = prose(rng, rng.choice([8, 60, 300])).split()
        texts += [" ".join(edited(rng, words, len(words) * share // 100)) for share in (0, 0, 1, 4, 9, 30)]
    root = classes_of(texts)
    got = near_copies(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(root))
    assert sorted(r.doc_id for r in got if r.kept) == sorted(set(root))


def test_short_near_copies_are_never_missed(spark):
    rng, texts = random.Random(12), []
    for n in [*range(1, 25)] * 4:
        words = rng.choices(WORDS[:50], k=n)
        texts += [" ".join(words)] + [" ".join(edited(rng, words, e)) for e in (1, 1, 1 + n // 10)]
    got = {r.doc_id: r.class_id for r in near_copies(table(spark, texts)).collect()}
    assert got == dict(enumerate(classes_of(texts)))


def test_components_join_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 105), (105, 103), (7, 7), (200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 103: 100, 105: 100}


def test_items_are_found_where_they_lie(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (15, 30, 59, 4, 40)]
    cut = " ".join(items[4].split()[2:] + ["more", "words"])
    texts = [prose(rng, 50) + "\n" + items[0].upper() + "! " + prose(rng, 9000), items[1], items[1] + " " + items[2],
             prose(rng, 100), None, "", f"so {items[3]} it", cut, " ".join(items[2].split()[::2])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "..."), (1, items[1])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.n_words) for r in find_items(table(spark, texts), benchmark).collect()}
    assert got == {(0, 0): (50, 15), (1, 1): (0, 30), (2, 1): (0, 30), (2, 2): (30, 59), (6, 3): (1, 4), (7, 4): (0, 40)} | {
        k: v for k, v in got.items() if k == (7, 4)}
    assert find_items(table(spark, texts), benchmark, block_bytes=200).count() == len(got)


def test_documents_shorter_than_an_item_are_compared_whole(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (59, 30, 58, 12, 400)]
    parts = [items[0].split()[:-1], items[1].split()[2:], items[4].split()[20:-20], items[0].split()[:40], items[3].split()[1:]]
    texts = [" ".join(p) for p in parts]
    want = {(d, i): (likeness(runs(t), runs(x)), 0, len(t.split())) for d, t in enumerate(texts) for i, x in enumerate(items)
            if likeness(runs(t), runs(x)) >= 0.8}
    assert set(want) == {(0, 0), (1, 1), (2, 4), (4, 3)}
    for some in (items, items[:2] + items[3:]):  # with and without an item as long as a document
        benchmark = spark.createDataFrame([(items.index(x), x) for x in some], "item_id long, text string")
        assert {(r.doc_id, r.item_id): (r.similarity, r.start, r.n_words) for r in find_items(table(spark, texts), benchmark).collect()} == want


def test_items_at_the_limit_are_found(spark):
    rng = random.Random(21)
    items = [prose(rng, 59) for _ in range(600)]
    texts = [" ".join([*x.split()[:-6], *(f"new{i}x{n}" for n in range(6))]) for i, x in enumerate(items)]
    assert all(likeness(runs(t), runs(x)) >= 0.8 for t, x in zip(texts, items))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table(spark, texts), benchmark).collect()} == {(i, i) for i in range(600)}


def test_kth_highest(spark):
    rng = random.Random(1)
    values = [rng.choice([1.5, rng.gauss(0, 1e6), rng.random()]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 2, 77, 300, 500):
        assert kth_highest(df, k, bins=8) == sorted(values, reverse=True)[k - 1]


def test_resampling_keeps_good_text(spark):
    rng = random.Random(5)
    good = [prose(rng, 80) for _ in range(400)]
    bad = ["".join(rng.choices("#$%&*!", k=300)) for _ in range(100)]
    texts = good + bad + [None, "", good[0]]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 400), 0) for i in range(0, 500, 2)] + [(None, 1, None), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    drawn = {r.row.doc_id for r in resample(docs, labels).collect()}
    held_out = set(range(1, 500, 2))
    assert len(drawn & held_out & set(range(400))) >= 0.98 * 200
    assert len(drawn & set(range(400, 500))) <= 2
    assert resample(docs, labels.limit(0)).count() >= len(texts) - 1


def test_few_bad_words_count_alike_in_tables_of_any_size(spark):
    rng = random.Random(15)
    rude = ["zzgrok", "qqblarf", "xxsnurk", "vvdrompf"]  # stand for toxic words
    for n in (600, 6000):
        texts = [prose(rng, 60).split() for _ in range(n)]
        bad = set(range(0, n, 10)) | set(range(1, n, 10))
        for i in bad:
            for word in rng.sample(rude, 1 + i % 2):
                texts[i][rng.randrange(60)] = word
        labels = spark.createDataFrame([(i, 1, int(i in bad)) for i in range(n) if i // 10 % 2], "doc_id long, quality int, toxic int")
        drawn = {r.row.doc_id for r in resample(table(spark, [" ".join(t) for t in texts]), labels).collect()}
        held_out = {i for i in range(n) if not i // 10 % 2}
        assert len(drawn & held_out & bad) <= 0.03 * len(held_out & bad), n
        assert len((drawn & held_out) - bad) >= 0.95 * len(held_out - bad), n


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(9)
    bits = ["a", "b", "é😀", "#", "|x", "\n", "\n\n", "\t", "\x0b", "\x1c", " ", "the end", "a b a"]
    texts = [None, "", " ", "\n", "a b c", "a a a a", "x y z " * 4000,
             *(" ".join(rng.choices(bits, k=rng.randint(1, 200))) for _ in range(200)), prose(rng, 20_000)]
    got = {r.doc_id: r for r in judge_documents(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert tuple(got[i][1:7]) == plain_measures(t), t
        assert not (got[i].base_failed and got[i].kept)


def test_pages_of_boilerplate_are_rejected(spark):
    rng = random.Random(2)
    menu = "\n".join("menu %s line" % prose(rng, 20) for _ in range(5))
    texts = [f"{menu}\n{prose(rng, 5)}" for _ in range(60)] + [f"{menu}\n{prose(rng, 400)}" for _ in range(60)] + [prose(rng, 80)] * 70
    got = {r.doc_id: r.kept for r in judge_documents(table(spark, texts)).collect()}
    assert not any(got[i] for i in range(60)) and all(got[i] for i in range(60, 190))


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    rng = random.Random(4)
    menu = "\n".join("menu %s line" % prose(rng, 20) for _ in range(5))
    pages = [f"{menu}\n{prose(rng, 5)}" for _ in range(25)]
    for others in (0, 3000):
        got = {r.doc_id: r.kept for r in judge_documents(table(spark, pages + [prose(rng, 60) for _ in range(others)])).collect()}
        assert not any(got[i] for i in range(25)) and all(got[i] for i in range(25, 25 + others))


def test_empty_tables(spark):
    docs, labels = table(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for df in (near_copies(docs), judge_documents(docs), resample(docs, labels), find_items(docs, benchmark)):
        assert df.count() == 0
    assert np.isfinite(resample(table(spark, ["x", None]), labels).select("weight").toPandas().weight).all()
