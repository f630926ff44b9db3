"""Model study: exact stratified split, metric identities, threshold search and
KNN imputation checked against brute force on small made-up inputs."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.models.dataset import FEATURES, LEAKAGE, NUMERIC, assign_split, training_tasks
from emporium.models.evaluate import binary_metrics, class_reports, f1_best_threshold, rescore_at_threshold


def test_features_and_leakage_disjoint():
    assert len(FEATURES) == 18 and len(NUMERIC) == 16
    assert not set(FEATURES) & set(LEAKAGE)


def test_split_is_exact_and_partition_free(spark):
    rows = [(f"id{i:05d}", 1 if i % 7 == 0 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "order_id string, low_review_flag int")
    a = assign_split(df, seed=42)
    b = assign_split(df.repartition(13), seed=42, bucket_bits=6)
    got_a = dict(a.select("order_id", "split").collect())
    assert got_a == dict(b.select("order_id", "split").collect())
    counts = a.groupBy("low_review_flag", "split").count().collect()
    per = {(r[0], r[1]): r[2] for r in counts}
    for flag in (0, 1):
        n = per[(flag, "test")] + per[(flag, "train")]
        assert per[(flag, "test")] == math.floor(n * 0.2 + 0.5)
    other = dict(assign_split(df, seed=7).select("order_id", "split").collect())
    assert other != got_a


def test_share_of_a_training_task_does_not_grow_with_the_table():
    assert training_tasks(5_000, 12) == training_tasks(400_000, 12) == 12
    assert all(rows / training_tasks(rows, 12) <= 100_000 for rows in (4_000_000, 24_000_001))


def _brute_best(scores, labels):
    best = None
    pos = sum(labels)
    for t in sorted(set(scores)):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 0)
        f1 = 2 * tp / (2 * tp + fp + (pos - tp))
        if best is None or (f1, t) >= (best[0], best[1]):
            best = (f1, t, tp / (tp + fp), tp / pos)
    return best


def test_threshold_of_hand_example(spark):
    df = spark.createDataFrame([("a", 1, .9), ("b", 0, .8), ("c", 1, .7), ("d", 0, .6)],
                               "order_id string, low_review_flag int, probability double")
    row = f1_best_threshold(df).first()
    assert (row.threshold, row.f1) == (0.7, 0.8)


def test_threshold_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(str(i), int(rng.random() < 0.3), round(rng.random(), 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "order_id string, low_review_flag int, probability double")
    f1, t, p, r = _brute_best([x[2] for x in rows], [x[1] for x in rows])
    got = f1_best_threshold(df.repartition(5)).first()
    assert got.threshold == t
    assert got.f1 == pytest.approx(f1) and got.precision == pytest.approx(p)
    assert got.recall == pytest.approx(r)


def test_threshold_without_positives_is_null(spark):
    df = spark.createDataFrame([("a", 0, .4)], "order_id string, low_review_flag int, probability double")
    assert tuple(f1_best_threshold(df).first()) == (None, None, None, None)


def test_metrics_and_rescore(spark):
    df = spark.createDataFrame([("a", 1, .9), ("b", 0, .8), ("c", 1, .2), ("d", 0, .1)],
                               "order_id string, low_review_flag int, probability double")
    m = binary_metrics(rescore_at_threshold(df, 0.5)).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (1, 1, 1, 1)
    assert (m.accuracy, m.precision, m.recall, m.f1) == (0.5, 0.5, 0.5, 0.5)
    high = {r.order_id: r.prediction for r in rescore_at_threshold(df, 0.85).collect()}
    low = {r.order_id: r.prediction for r in rescore_at_threshold(df, 0.5).collect()}
    assert all(high[k] <= low[k] for k in high)
    empty = binary_metrics(df.limit(0).withColumn("prediction", F.lit(1))).first()
    assert (empty.accuracy, empty.f1) == (0.0, 0.0)


def _brute_force_fill(donors, queries, width):
    want = {}
    for qi, q in enumerate(queries):
        for j in np.flatnonzero(np.isnan(q)):
            dists = []
            for di, d in enumerate(donors):
                if np.isnan(d[j]):
                    continue
                both = ~np.isnan(q) & ~np.isnan(d)
                if not both.any():
                    continue
                dist = math.sqrt(width / both.sum() * ((q[both] - d[both]) ** 2).sum())
                dists.append((dist, f"d{di:05d}", d[j]))
            near = sorted(dists)[:3]
            if not near:
                continue
            if any(dd == 0 for dd, _, _ in near):
                zero = [v for dd, _, v in near if dd == 0]
                want[(f"q{qi}", int(j))] = sum(zero) / len(zero)
            else:
                want[(f"q{qi}", int(j))] = (sum(v / dd for dd, _, v in near)
                                            / sum(1 / dd for dd, _, _ in near))
    return want


def test_knn_neighbour_values_match_brute_force(spark, monkeypatch):
    from emporium.models import knn
    # Small cells and slices so the grid, the later rounds and the slicing of
    # crowded cells all take part on a few hundred rows.
    monkeypatch.setattr(knn, "CELL_TARGET", 20)
    monkeypatch.setattr(knn, "DONOR_SLICE", 16)
    monkeypatch.setattr(knn, "QUERY_SLICE", 4)
    rng = np.random.default_rng(5)
    width = len(NUMERIC)
    donors = rng.normal(size=(400, width))
    donors[rng.random(donors.shape) < 0.1] = np.nan
    # A hot cell: many donors on one point, and a column with few values.
    donors[:120, :] = np.round(donors[:120, :], 0)
    donors[:, 5] = rng.integers(0, 3, size=400)
    queries = rng.normal(size=(40, width))
    queries[rng.random(queries.shape) < 0.25] = np.nan
    queries[:, 3] = np.nan
    # A query equal to a donor (distance 0) and one far outside the donors.
    queries[0] = donors[7]
    queries[0, 3] = np.nan
    queries[1] = 25.0
    queries[1, [3, 9]] = np.nan
    d_df = spark.createDataFrame(
        [(f"d{i:05d}", [float(x) for x in row]) for i, row in enumerate(donors)],
        "order_id string, v array<double>").repartition(3)
    q_df = spark.createDataFrame(
        [(f"q{i}", [float(x) for x in row]) for i, row in enumerate(queries)],
        "order_id string, v array<double>").repartition(2)
    got = {(r.order_id, r.j): r.imputed for r in knn.neighbour_values(d_df, q_df).collect()}
    want = _brute_force_fill(donors, queries, width)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value), key


@pytest.fixture(scope="module")
def study(spark, mp001):
    """A study with few trees."""
    from emporium.models.study import LowReviewStudy
    return LowReviewStudy(mp001.master, forest_trees=10, balanced_trees=12)


def test_every_tree_of_the_balanced_forest_has_its_own_draw(study):
    neg, pos = study.class_counts
    lows = {r.order_id for r in study.encoded_train.filter("low_review_flag = 1").collect()}
    draws = []
    for draw in study.balanced_draws():
        ids = {r.order_id: r.low_review_flag for r in draw.collect()}
        assert {i for i, flag in ids.items() if flag} == lows and len(ids) == 2 * pos
        draws.append({i for i, flag in ids.items() if not flag})
    assert len(set(map(frozenset, draws))) == 12
    # Independent draws of pos out of neg share pos * pos / neg orders.
    shared = [len(a & b) for a, b in itertools.combinations(draws, 2)]
    assert 0.8 < np.mean(shared) / (pos * pos / neg) < 1.2


def test_balanced_forest_learns_from_its_draws_in_few_passes(spark, study):
    from emporium.models import forest
    rows = study.balanced_rows.select("order_id", "place").collect()
    draw = forest.balanced(*study.class_counts, study.balanced_factors)
    for tree, frame in enumerate(study.balanced_draws()[:3]):
        seen, _ = draw(0, np.array([r.place for r in rows]), tree)
        assert {rows[i].order_id for i in seen} == {r.order_id for r in frame.collect()}
    jobs = spark.sparkContext._jsc.sc().dagScheduler().nextJobId
    before = jobs()
    study.balanced_forest()
    assert jobs() - before <= study.forest_depth + 5


def test_forest_splits_where_labels_differ(spark, tmp_path):
    from pyspark.ml.functions import array_to_vector

    from emporium.models import boosting, forest
    # The label depends on one numeric and on one column of the one-hot block; the other numeric is noise.
    value = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000 for i in range(2)]
    code = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4))
    spark.range(6000, numPartitions=4).select((-((value[0] > 0.5) != (code == 2)).cast("int")).alias("mark"), array_to_vector(F.array(
        *value, *[(code == i).cast("double") for i in range(3)])).alias("features")).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    found = forest.fit(rows, "mark", boosting.Bins.fit(rows, 2, [3]), forest.bootstrap(1), 20, 6, (1.0, 2.0))
    scored = rows.select("mark", found.probability().alias("p")).collect()
    assert sum((r.p >= 0.5) == (r.mark < 0) for r in scored) > 0.95 * len(scored)
    shares = found.importances()
    assert shares.sum() == pytest.approx(1) and min(shares[0], shares[4]) > max(shares[[1, 2, 3]])


def test_models_tell_low_reviews_apart(study):
    for scored in (study.logistic(), study.random_forest(), study.balanced_forest(), study.cluster_feature_forest()):
        assert scored.columns == ["order_id", "low_review_flag", "probability", "prediction"]
        means = dict(scored.groupBy("low_review_flag").agg(F.avg("probability")).collect())
        assert scored.count() == study.test.count() and 0 <= means[0] < means[1] <= 1
        assert binary_metrics(scored).first().accuracy > 0.6


def test_label_counts_and_missing_values(study):
    counts = {(r.subset, r.low_review_flag): r.orders for r in study.label_counts().collect()}
    assert all(counts["all", f] == counts["train", f] + counts["test", f] for f in (0, 1))
    row = study.model_set.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEATURES]).first()
    assert {r.feature: r.missing_count for r in study.feature_missing_profile().collect()} == row.asDict()


def test_encoding_is_fitted_on_train(spark, study):
    from emporium.models.encode import encode, encoded_names
    names = encoded_names(study.encoder)
    odd = spark.createDataFrame([("o", "never seen", None, *[None] * len(NUMERIC))], study.model_set.drop("low_review_flag").schema)
    values = dict(zip(names, encode(study.encoder, odd, ["order_id"]).first().features.toArray()))
    assert not any(v for n, v in values.items() if n.startswith("order_status_") or n.startswith("customer_state_") and "Missing" not in n)
    middle = {r.feature: r.median for r in study.train_feature_medians().collect()}
    spread = study.train.agg(*[F.stddev(F.coalesce(c, F.lit(middle[c]))).alias(c) for c in NUMERIC]).first()
    means = study.train.agg(*[F.avg(F.coalesce(c, F.lit(middle[c]))).alias(c) for c in NUMERIC]).first()
    for c in NUMERIC:
        assert values[c] == pytest.approx((middle[c] - means[c]) / spread[c] if spread[c] else 0.0, abs=1e-6)


def test_importances_are_ranked_and_readable(study):
    found = study.forest_importances().collect()
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert sum(r.importance for r in found) == pytest.approx(1) and found[0].importance >= found[-1].importance
    assert {"is late", "status: delivered"} <= {r.feature_clean for r in found}


def test_class_reports_obey_their_laws(spark):
    counts = {"a": (30, 10, 50, 20), "b": (0, 0, 60, 50), "c": (0, 0, 0, 0)}
    found = class_reports(spark.createDataFrame([(m, *c) for m, c in counts.items()], "model string, tp long, fp long, tn long, fn long"))
    rows = {(r.model, r.class_label): tuple(r[2:]) for r in found.collect()}
    assert rows["a", "Low Review"] == (0.75, 0.6, 0.6667, 50)
    assert rows["a", "Not Low Review"] == (0.7143, 0.8333, 0.7692, 60)
    assert rows["a", "macro avg"] == (0.7321, 0.7167, 0.7179, 110)
    assert rows["a", "weighted avg"][1] == round(80 / 110, 4)  # the accuracy
    assert rows["b", "Low Review"] == (0.0, 0.0, 0.0, 50) and rows["c", "weighted avg"] == (0.0, 0.0, 0.0, 0)


def test_boosted_trees_learn_all_configurations_in_the_same_passes(spark, tmp_path):
    from pyspark.ml.functions import array_to_vector

    from emporium.models import boosting
    # The label depends on two numerics together and on one column of the one-hot block.
    rows = spark.range(6000, numPartitions=4).select(
        F.col("id"), (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("a"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000).alias("b"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)).alias("c"))
    rows = rows.select("id", (((F.col("a") > 0.5) != (F.col("b") > 0.3)) | (F.col("c") == 2)).cast("int").alias("y"), array_to_vector(F.array(
        "a", "b", *[(F.col("c") == i).cast("double") for i in range(3)])).alias("features"))
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    bins = boosting.Bins.fit(rows, 2, [3])
    configs = [boosting.Boosting(12, 0.3, 1.0, 1.0, (1.0, 1.0)), boosting.Boosting(30, 0.3, 0.8, 0.8, (1.0, 2.0))]
    before = spark.sparkContext._jsc.sc().dagScheduler().nextJobId()
    forests = boosting.fit(rows, "y", bins, configs, depth=4)
    assert spark.sparkContext._jsc.sc().dagScheduler().nextJobId() - before <= 30 * 4 + 2
    assert [len(f) for f in forests] == [12, 30]
    scored = rows.select("y", boosting.probabilities(forests, bins).alias("p")).collect()
    for i in range(2):
        assert sum((r.p[i] >= 0.5) == (r.y == 1) for r in scored) > 0.95 * len(scored)


def test_imputation_stores_no_copy_of_the_donors(spark):
    from pathlib import Path
    from urllib.parse import urlparse

    from emporium.models.knn import neighbour_values
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def stored() -> int:
        return sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())

    values = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(10_000)) / 10_000 for i in range(3)]
    donors = spark.range(20_000).select(F.col("id").cast("string").alias("order_id"), F.array(*values).alias("v"))
    queries = spark.range(20_000, 20_005).select(
        F.col("id").cast("string").alias("order_id"), F.array(*values[:2], F.lit(float("nan"))).alias("v"))
    before = stored()
    assert neighbour_values(donors, queries).count() == 5
    assert stored() - before < 20_000 * 16
