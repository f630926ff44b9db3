"""Running totals, ranks and cuts against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from emporium.functions.running import quantile_cuts, ranked, totals_before


@pytest.fixture(autouse=True)
def several_slices(spark):
    """Small tables would be merged into one slice."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_totals_of_a_busy_key_span_slices(spark):
    rng = random.Random(5)
    rows = [("busy", i, rng.randint(0, 9)) for i in range(1500)]
    rows += [(k, i, rng.randint(0, 9)) for k in ("a", None, "c", "z") for i in range(20)]
    df = spark.createDataFrame(rows, "k string, t int, x int").repartition(7)
    got = totals_before(df, ["k"], [F.asc("t")], {"before": "x", "places": "t"})
    assert sorted(map(str, got.collect())) == sorted(
        f"Row(k={k!r}, t={t}, x={x}, before={sum(r[2] for r in rows if r[0] == k and r[1] < t)}, "
        f"places={sum(r[1] for r in rows if r[0] == k and r[1] < t)})" for k, t, x in rows)
    assert totals_before(df.limit(0), ["k"], [F.asc("t")], {"before": "x"}).count() == 0


def test_ranks(spark):
    values = random.Random(1).sample(range(10**6), 2000)
    got = ranked(spark.createDataFrame([(v,) for v in values], "v int"), [F.desc("v")])
    assert {r.v: r["rank"] for r in got.collect()} == {v: n for n, v in enumerate(sorted(values, reverse=True), 1)}


def test_cuts_place_every_value(spark):
    rng = random.Random(2)
    for values in ([1], [1, 1, 1, 2], list(range(100)), [1] * 90 + [5] * 5 + list(range(10)), rng.choices(range(50), k=333), []):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v int")
        cuts = quantile_cuts(df, "v", 5).first().cuts
        assert {v: sum(c < v for c in cuts) for v in values} == {v: 5 * sum(w < v for w in values) // len(values) for v in values}
