import heapq
import random

from pyspark.sql import functions as F

from emporium.llm.mixing import apportion, mixed_documents, plan_mix, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def brute_force_seats(weights, seats, caps):
    won = [0] * len(weights)
    for _ in range(seats):
        _, i = max((w / (2 * q + 1), -i) for i, (w, q, c) in enumerate(zip(weights, won, caps)) if q < c)
        won[-i] += 1
    return won


def test_seats_equal_awarding_one_by_one():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 9)
        weights = [rng.choice([1.0, 2.0, 2.0, 7.5, rng.random() * 50 + 0.01]) for _ in range(n)]
        caps = [rng.randint(1, 40) for _ in range(n)]
        seats = rng.randint(0, sum(caps))
        assert list(apportion(weights, seats, caps)) == brute_force_seats(weights, seats, caps)


def test_targets_share_the_excess():
    assert source_targets([100, 10, 90], [1, 1, 1], 3) == [85.0, 30.0, 85.0]
    assert source_targets([0, 10], [5, 1], 3) == [0.0, 10.0]


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w%d" % rng.randrange(50) for _ in range(rng.choice([0, 1, 40, 300, 900]))),
             rng.choice(["a", "a", "a", "b", "é", None]), "clash") for i in range(400)]
    rows += [(7, None, "a", None), (None, "one two", None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plan = plan_mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(plan) == len(rows)
    assert sorted(map(str, plan)) == sorted(map(str, plan_mix(docs.repartition(3)).select(
        "row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()))
    total = sum(r.size for r in plan)
    assert abs(sum(dict((r.source, r.target) for r in plan).values()) - total) < 1e-6 * total
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(200, 0.01 * own[0].target)
        assert all(0 <= r.taken <= 3 * r.size for r in own)

    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(
        F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).collect()}
    want = {}
    for r in plan:
        want[r.doc_id] = want.get(r.doc_id, 0) + r.taken
    assert {k: v for k, v in words.items() if v} == {k: v for k, v in want.items() if v}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert plan_mix(docs).count() == 0
    assert mixed_documents(docs).count() == 0
