"""The low-review model study: split, encode, train, score and compare.

One :class:`LowReviewStudy` holds the pieces shared by every model: the model
set with its split, the encoder fitted on train and the encoded rows.  The
encoded rows are checkpointed once to the session's checkpoint folder, which
cuts the lineage back to the raw tables before the iterative fits start, so a
lost executor recomputes from the checkpoint and not from the master build.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.running import ranked
from emporium.models import boosting, forest
from emporium.models import cluster as km
from emporium.models.dataset import (LABEL, assign_split, feature_missing_profile, label_counts,
                                     model_set, train_feature_medians, training_tasks)
from emporium.models.encode import encode, encoded_names, fit_encoder, one_hot_sizes, probability_of_one
from emporium.models.evaluate import binary_metrics, class_reports, f1_best_threshold, rescore_at_threshold
from emporium.session import ensure_checkpoint_dir

# Boosted-tree configurations: rounds, step, row/feature sampling, weighting.
BOOSTING_DEPTH = 5
BOOSTING_CONFIGS = {
    "A": dict(rounds=200, step=0.05, rows=1.0, columns=1.0, weighting="balanced"),
    "B": dict(rounds=300, step=0.05, rows=0.8, columns=0.8, weighting="positive"),
    "C": dict(rounds=400, step=0.03, rows=0.8, columns=0.8, weighting="positive"),
}

MODEL_NAMES = [
    "Logistic Regression", "Random Forest", "Random Forest Tuned Threshold",
    "Balanced Random Forest", "Gradient Boosting A", "Gradient Boosting B",
    "Gradient Boosting C", "Random Forest KNN Imputation Tuned",
    "Random Forest Cluster Feature Tuned",
]

SCORED_COLUMNS = ["order_id", LABEL, "probability", "prediction"]


def run_concurrently(tasks: dict):
    """Run independent fits at once from driver threads; Spark schedules their
    jobs side by side, which keeps executors busy between the many small jobs
    of iterative learners."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


class LowReviewStudy:
    def __init__(self, master: DataFrame, seed: int = 42, forest_trees: int = 100,
                 forest_depth: int = 12, balanced_trees: int = 200,
                 clusters: int = 6):
        self.master = master
        self.seed = seed
        self.forest_trees = forest_trees
        self.forest_depth = forest_depth
        self.balanced_trees = balanced_trees
        self.clusters = clusters
        ensure_checkpoint_dir(master.sparkSession)

    # -- data -------------------------------------------------------------
    @cached_property
    def model_set(self) -> DataFrame:
        return model_set(self.master)

    @cached_property
    def split_set(self) -> DataFrame:
        return assign_split(self.model_set, self.seed).checkpoint(eager=True)

    @property
    def train(self) -> DataFrame:
        return self.split_set.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split_set.filter(F.col("split") == "test")

    def assignment(self) -> DataFrame:
        return self.split_set.select("order_id", LABEL, "split")

    def label_counts(self) -> DataFrame:
        return label_counts(self.split_set)

    def feature_missing_profile(self) -> DataFrame:
        return feature_missing_profile(self.model_set)

    def train_feature_medians(self) -> DataFrame:
        return train_feature_medians(self.train)

    @cached_property
    def encoder(self):
        return fit_encoder(self.train)

    @cached_property
    def encoded(self) -> DataFrame:
        """Encoded rows, checkpointed, in at least one partition per core and
        one per ROWS_PER_TASK rows, so every tree level's pass is spread over
        all cores without a swarm of tiny tasks."""
        parts = training_tasks(self.split_set.count(), self.master.sparkSession.sparkContext.defaultParallelism)
        return (encode(self.encoder, self.split_set, ["order_id", LABEL, "split"])
                .repartition(parts).checkpoint(eager=True))

    @property
    def encoded_train(self) -> DataFrame:
        return self.encoded.filter(F.col("split") == "train")

    @property
    def encoded_test(self) -> DataFrame:
        return self.encoded.filter(F.col("split") == "test")

    @cached_property
    def class_counts(self) -> tuple[int, int]:
        """(negatives, positives) in train: a two-row aggregate."""
        rows = dict(self.train.groupBy(LABEL).count().collect())
        return int(rows.get(0, 0)), int(rows.get(1, 0))

    def class_weights(self, weighting: str) -> tuple[float, float]:
        """Weights of negatives and positives: 'balanced' gives n/(2*n_class); 'positive'
        gives the positives neg/pos and the negatives 1."""
        neg, pos = self.class_counts
        n = neg + pos
        if weighting == "balanced":
            return n / (2.0 * max(neg, 1)), n / (2.0 * max(pos, 1))
        return 1.0, neg / max(pos, 1)

    def weighted(self, df: DataFrame, weighting: str) -> DataFrame:
        """Add weight column ``w``."""
        w_neg, w_pos = self.class_weights(weighting)
        return df.withColumn("w", F.when(F.col(LABEL) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))

    # -- scoring ----------------------------------------------------------
    @staticmethod
    def scored(model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        out = model.transform(df).select("order_id", LABEL,
                                         probability_of_one().alias("probability"))
        return rescore_at_threshold(out, threshold)

    @staticmethod
    def tuned(scored: DataFrame) -> DataFrame:
        """Re-label scores at their F1-best threshold.  The threshold is one
        value of a one-row aggregate; without positives nothing is flagged."""
        scored = scored.checkpoint(eager=True)
        threshold = f1_best_threshold(scored).first()["threshold"]
        if threshold is None:
            return scored.withColumn("prediction", F.lit(0)).select(*SCORED_COLUMNS)
        return rescore_at_threshold(scored, threshold).select(*SCORED_COLUMNS)

    # -- models -----------------------------------------------------------
    def logistic(self) -> DataFrame:
        train = self.weighted(self.encoded_train, "balanced")
        n = sum(self.class_counts)
        # sklearn-style C=1: the penalty 1/2|b|^2 against a weighted log-loss sum
        # equals Spark's mean-loss objective with regParam = 1 / sum(weights) = 1 / n.
        lr = LogisticRegression(labelCol=LABEL, weightCol="w", maxIter=1000, regParam=1.0 / n,
                                elasticNetParam=0.0, standardization=False)
        return self.scored(lr.fit(train), self.encoded_test)

    def _bins(self, train: DataFrame) -> boosting.Bins:
        """Bins of ``features`` that end with the encoder's one-hot blocks."""
        sizes = one_hot_sizes(self.encoder)
        return boosting.Bins.fit(train, train.select("features").first()["features"].size - sum(sizes), sizes)

    def _forest(self, train: DataFrame) -> forest.Forest:
        """Class-weighted forest learned from stored ``train`` rows."""
        return forest.fit(train.withColumn("mark", -F.col(LABEL)), "mark", self._bins(train), forest.bootstrap(self.seed), self.forest_trees,
                          self.forest_depth, self.class_weights("balanced"), self.seed)

    @staticmethod
    def _forest_scores(model: forest.Forest, df: DataFrame) -> DataFrame:
        return rescore_at_threshold(df.select("order_id", LABEL, model.probability().alias("probability")), 0.5)

    @cached_property
    def forest_model(self) -> forest.Forest:
        return self._forest(self.encoded_train)

    def random_forest(self) -> DataFrame:
        return self._forest_scores(self.forest_model, self.encoded_test)

    def boosted_all(self) -> DataFrame:
        """Test scores of every boosted-tree configuration; all learn in the same passes."""
        configs = [boosting.Boosting(weights=self.class_weights(c["weighting"]), **{k: v for k, v in c.items() if k != "weighting"})
                   for c in BOOSTING_CONFIGS.values()]
        bins = self._bins(self.encoded_train)
        forests = boosting.fit(self.encoded_train, LABEL, bins, configs, BOOSTING_DEPTH, self.seed)
        chances = self.encoded_test.select("order_id", LABEL, boosting.probabilities(forests, bins).alias("_chances"))
        per_config = F.arrays_zip(F.array(*map(F.lit, BOOSTING_CONFIGS)).alias("config"), F.col("_chances").alias("probability"))
        scores = chances.select("order_id", LABEL, F.inline(per_config).alias("config", "probability")).checkpoint()
        return rescore_at_threshold(scores, 0.5).select("config", *SCORED_COLUMNS)

    @cached_property
    def balanced_rows(self) -> DataFrame:
        """Encoded train rows with ``place``: that of a negative in a random order, and -1 for
        positives."""
        train = self.encoded_train.select("order_id", LABEL, "features")
        negatives = ranked(train.filter(F.col(LABEL) == 0), [F.xxhash64("order_id", F.lit(self.seed)), F.col("order_id")], "place")
        rows = train.filter(F.col(LABEL) == 1).withColumn("place", F.lit(-1).cast("long")).unionByName(negatives)
        return rows.coalesce(training_tasks(sum(self.class_counts), rows.sparkSession.sparkContext.defaultParallelism)).checkpoint()

    @cached_property
    def balanced_factors(self) -> list[int]:
        """For each tree of the balanced forest a factor without common divisor with the number
        of negatives.  It deals their places anew, which gives each draw its exact size without
        sorting again."""
        neg, rng = max(self.class_counts[0], 1), random.Random(self.seed)
        return [next(f for f in iter(lambda: rng.randrange(1, 1 << 20), None) if math.gcd(f, neg) == 1) for _ in range(self.balanced_trees)]

    def balanced_draws(self) -> list[DataFrame]:
        """For each tree of the balanced forest its train rows: all positives, and as many
        negatives drawn for this tree alone."""
        (neg, pos), place = self.class_counts, F.col("place")
        return [self.balanced_rows.filter((place < 0) | (F.pmod(place * factor, F.lit(max(neg, 1))) < pos)).drop("place")
                for factor in self.balanced_factors]

    def balanced_forest(self) -> DataFrame:
        """Forest whose trees each see all positive train rows and their own draw of as
        many negatives; probabilities are the mean over all trees."""
        rows = self.balanced_rows
        model = forest.fit(rows, "place", self._bins(rows), forest.balanced(*self.class_counts, self.balanced_factors), self.balanced_trees,
                           self.forest_depth, seed=self.seed)
        return self._forest_scores(model, self.encoded_test)

    def forest_importances(self) -> DataFrame:
        names = encoded_names(self.encoder)
        values = self.forest_model.importances().tolist()
        spark = self.master.sparkSession
        rows = list(zip(names, [float(v) for v in values]))
        df = spark.createDataFrame(rows, "feature string, importance double")
        clean = F.regexp_replace(
            F.regexp_replace(F.regexp_replace("feature", "^order_status_", "status: "),
                             "^customer_state_", "state: "), "_", " ")
        from pyspark.sql import Window
        rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
        return df.select("feature", clean.alias("feature_clean"), "importance",
                         rank.cast("int").alias("rank")).orderBy("rank")

    # -- clusters ---------------------------------------------------------
    def kmeans_sweep(self, ks=range(3, 9), sample_size: int = 10_000) -> DataFrame:
        rows = []
        for k in ks:
            model = km.fit_kmeans(self.encoded_train, k, self.seed)
            assigned = model.transform(self.encoded_train)
            sil = km.euclidean_silhouette(km.silhouette_sample(assigned, sample_size, self.seed))
            rows.append((int(k), km.inertia(model, assigned), sil))
        return self.master.sparkSession.createDataFrame(
            rows, "k int, inertia double, silhouette double")

    @cached_property
    def kmeans_model(self):
        return km.fit_kmeans(self.encoded_train, self.clusters, self.seed)

    def clustered(self) -> DataFrame:
        return self.kmeans_model.transform(self.encoded).withColumn(
            "cluster", F.col("cluster").cast("int"))

    def cluster_sizes(self) -> DataFrame:
        """Orders per subset and cluster, 0 where a cluster has none."""
        pairs = self.master.sparkSession.createDataFrame(
            [(s, c) for s in ("train", "test") for c in range(self.clusters)], "subset string, cluster int")
        found = (self.clustered().groupBy(F.col("split").alias("subset"), "cluster")
                 .agg(F.count(F.lit(1)).alias("n")))
        return pairs.join(found, ["subset", "cluster"], "left").select(
            "subset", "cluster", F.coalesce("n", F.lit(0)).cast("long").alias("orders"))

    def cluster_feature_forest(self) -> DataFrame:
        with_cluster = self.clustered().withColumn("_c", F.col("cluster").cast("double"))
        assembled = VectorAssembler(inputCols=["_c", "features"], outputCol="_f").transform(
            with_cluster).drop("features").withColumnRenamed("_f", "features")
        model = self._forest(assembled.filter(F.col("split") == "train"))
        return self.tuned(self._forest_scores(model, assembled.filter(F.col("split") == "test")))

    def knn_imputed_forest(self) -> DataFrame:
        from emporium.models.knn import knn_impute_features
        feats = knn_impute_features(self)
        model = self._forest(feats.filter(F.col("split") == "train"))
        return self.tuned(self._forest_scores(model, feats.filter(F.col("split") == "test")))

    # -- comparison -------------------------------------------------------
    def scored_models(self) -> dict[str, DataFrame]:
        """Test scores of all nine models; the fits run concurrently."""
        _ = self.encoded, self.class_counts, self.kmeans_model
        tasks = {
            "Logistic Regression": self.logistic,
            "Random Forest": self.random_forest,
            "Balanced Random Forest": self.balanced_forest,
            "Gradient Boosting": self.boosted_all,
            "Random Forest KNN Imputation Tuned": self.knn_imputed_forest,
            "Random Forest Cluster Feature Tuned": self.cluster_feature_forest,
        }
        scored = run_concurrently(tasks)
        for config in BOOSTING_CONFIGS:
            scored[f"Gradient Boosting {config}"] = scored["Gradient Boosting"].filter(F.col("config") == config).drop("config")
        scored["Random Forest Tuned Threshold"] = self.tuned(scored["Random Forest"])
        return {name: scored[name] for name in MODEL_NAMES}

    @cached_property
    def model_metrics(self) -> dict:
        """Confusion counts and metrics of every model: nine one-row aggregates, computed
        side by side."""
        return run_concurrently({n: (lambda s=s: binary_metrics(s).first()) for n, s in self.scored_models().items()})

    def model_comparison(self) -> DataFrame:
        rows = [(n, *[round(self.model_metrics[n][c], 4) for c in ("accuracy", "precision", "recall", "f1")]) for n in MODEL_NAMES]
        table = self.master.sparkSession.createDataFrame(
            rows, "model string, accuracy double, precision double, recall double, f1_score double")
        return table.orderBy(F.desc("f1_score"), F.asc("model"))

    def class_reports(self) -> DataFrame:
        """Metrics of both classes and their means for every model."""
        rows = [(n, *[self.model_metrics[n][c] for c in ("tp", "fp", "tn", "fn")]) for n in MODEL_NAMES]
        return class_reports(self.master.sparkSession.createDataFrame(rows, "model string, tp long, fp long, tn long, fn long"))


def f1_gap_top_two(comparison: DataFrame) -> DataFrame:
    """F1 of the best model minus that of the second, in the table's order."""
    from pyspark.sql import Window
    # The comparison has one row per model, so ranking it in one window is cheap.
    ordered = comparison.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc("f1_score"), F.asc("model"))))
    return ordered.agg(
        F.max(F.when(F.col("_r") == 1, F.col("model"))).alias("best_model"),
        F.max(F.when(F.col("_r") == 2, F.col("model"))).alias("second_model"),
        F.round(F.max(F.when(F.col("_r") == 1, F.col("f1_score")))
                - F.max(F.when(F.col("_r") == 2, F.col("f1_score"))), 4).alias("f1_gap"))
