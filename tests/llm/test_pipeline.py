"""Each stage of the corpus pipeline, and the whole of it.  All texts are made up."""

import random
from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = ("doc_id long, text string, source string, row string, content string, kept_id long, kept_content string, "
          "leak long, id long, _content string, leak_id long")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
WORDS = [f"w{i}a{i * 7}" for i in range(900)]


def prose(rng, n, words=WORDS):
    return " ".join(rng.choices(words, k=n))


def corpus(rng):
    """Good prose, junk, near copies, benchmark items, and rows with null and repeated ids."""
    items = [prose(rng, 40) for _ in range(5)]
    good = [prose(rng, rng.randint(30, 200)) for _ in range(150)]
    junk = ["@@ ## zz%d !! " % (i % 7) * 60 for i in range(30)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(good + junk)]
    rows += [(1000 + i, " ".join(t.split()[:-1]), None) for i, t in enumerate(good[:20])]  # near copies
    rows += [(2000 + i, prose(rng, 60) + " " + item + " " + prose(rng, 60), "a") for i, item in enumerate(items)]
    rows += [(None, items[0] + " end", "a"), (None, prose(rng, 80), "b"), (None, prose(rng, 80), "b"), (7, prose(rng, 90), "b"),
             (2000, prose(rng, 90), "b"), (3000, None, "a"), (3001, "", None), rows[3], rows[3]]
    labels = [(i, 1, 0) for i in range(0, 150, 2)] + [(i, 0, 0) for i in range(150, 180, 2)]
    return rows, items, labels


def tables(spark, folder, rows, items, labels):
    clashing = [(*r, "row", "content", 1, "x", 2, 3, "y", 4) for r in rows]
    spark.createDataFrame(clashing, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def plain(df):
    return Counter((r.doc_id, r.text, r.source) for r in df.collect())


def test_stages(spark, tmp_path):
    rows, items, labels = corpus(random.Random(3))
    docs, all_rows = tables(spark, str(tmp_path), rows, items, labels), Counter(rows)
    stage = {name: lambda df, f=f: f(spark, df, str(tmp_path)) for name, f in pipeline.STAGES}

    good = stage["good documents"](docs)
    assert good.columns == COLUMNS and not plain(good) - all_rows
    kept = {r[0] for r in plain(good)}
    assert len(kept & set(range(150))) > 140 and len(kept & set(range(150, 180))) < 3

    single = stage["near copies"](docs)
    found = plain(single)
    assert single.columns == COLUMNS and not found - all_rows and set(found.values()) == {1}
    gone = {r[0] for r in all_rows} - {r[0] for r in found}
    assert set(range(1000, 1020)) <= gone and not gone & set(range(150))
    assert sum(r[0] is None for r in found) == 3 and sum(r[0] == 7 for r in found) == 2

    clean = stage["benchmark items"](docs)
    leaking = {r for r in all_rows if r[1] and any(item in r[1] for item in items)}
    assert clean.columns == COLUMNS and plain(clean) == Counter({r: n for r, n in all_rows.items() if r not in leaking})

    mixed = stage["source mix"](docs)
    assert mixed.columns == COLUMNS
    for doc_id, text, source in plain(mixed):  # of some texts only part of the words is taken
        assert any((i, s) == (doc_id, source) and Counter((text or "").split()) <= Counter((t or "").split()) for i, t, s in all_rows)

    for f in stage.values():
        assert f(docs.limit(0)).count() == 0


def test_whole_run(spark, tmp_path):
    rows, items, labels = corpus(random.Random(4))
    tables(spark, str(tmp_path), rows, items, labels)
    found = pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = {r.doc_id for r in found}
    assert found and not ids & set(range(1000, 1020)) and len(ids & set(range(150, 180))) < 3
    assert sum(r.doc_id is not None and r.doc_id >= 2000 for r in found) <= sum(r.doc_id in (2000, 3000, 3001) for r in found)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
