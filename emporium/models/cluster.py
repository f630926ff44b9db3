"""k-means on the encoded features: sweep, assignment and exact silhouette."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_kmeans(features: DataFrame, k: int, seed: int = 42) -> KMeansModel:
    return KMeans(k=k, seed=seed, maxIter=300, featuresCol="features", predictionCol="cluster").fit(features)


def inertia(model: KMeansModel, assigned: DataFrame) -> float:
    """Sum of squared distances of the assigned rows to the final centres."""
    centres = F.array(*[F.array(*map(F.lit, c.tolist())) for c in model.clusterCenters()])
    gaps = F.zip_with(vector_to_array("features"), F.get(centres, F.col("cluster")), lambda a, b: (a - b) * (a - b))
    return float(assigned.agg(F.sum(F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x))).first()[0])


def silhouette_sample(assigned: DataFrame, sample_size: int = 10_000, seed: int = 42) -> DataFrame:
    """At most ``sample_size`` rows picked by a seeded hash of order_id (a
    top-k on the hash, so the pick does not depend on partitioning)."""
    h = F.xxhash64(F.col("order_id"), F.lit(seed))
    return assigned.withColumn("_h", h).orderBy("_h", "order_id").limit(sample_size).drop("_h")


def euclidean_silhouette(sample: DataFrame) -> float:
    """Mean silhouette with plain Euclidean distance over a bounded sample.

    The sample (bounded by its size, not by the data) is broadcast; each task
    scores its share of the sample rows against all of it with numpy."""
    spark = sample.sparkSession
    local = sample.select(vector_to_array("features").alias("v"), "cluster").toPandas()
    if len(local) < 2:
        return float("nan")
    points = np.vstack(local["v"].to_numpy()).astype("float64")
    labels = local["cluster"].to_numpy().astype("int64")
    bc = spark.sparkContext.broadcast((points, labels))
    indexed = spark.createDataFrame(
        pd.DataFrame({"i": np.arange(len(local), dtype="int64")})).repartition(
        max(1, min(len(local) // 500, 64)))

    def score(batches):
        pts, lab = bc.value
        clusters = np.unique(lab)
        sizes = {c: int((lab == c).sum()) for c in clusters}
        for batch in batches:
            idx = batch["i"].to_numpy()
            d = np.sqrt(np.maximum(
                (pts[idx] ** 2).sum(1)[:, None] + (pts ** 2).sum(1)[None, :]
                - 2 * pts[idx] @ pts.T, 0.0))
            out = np.zeros(len(idx))
            for row, i in enumerate(idx):
                own = lab[i]
                if sizes[own] <= 1:
                    continue
                a = d[row, lab == own].sum() / (sizes[own] - 1)
                b = min(d[row, lab == c].mean() for c in clusters if c != own) \
                    if len(clusters) > 1 else 0.0
                out[row] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
            yield pd.DataFrame({"s": out})

    result = indexed.mapInPandas(score, "s double").agg(F.avg("s")).first()[0]
    bc.unpersist()
    return float(result)
