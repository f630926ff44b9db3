"""Scoring metrics: confusion counts, F1-optimal threshold and re-scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.models.dataset import LABEL
from emporium.operators.common import count_where


def _safe_ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def binary_metrics(scored: DataFrame, label: str = LABEL,
                   prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall and F1 for the positive class.
    A ratio with a zero denominator is 0."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(count_where((y == 1) & (p == 1)).alias("tp"),
                        count_where((y == 0) & (p == 1)).alias("fp"),
                        count_where((y == 0) & (p == 0)).alias("tn"),
                        count_where((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return counts.select(
        "tp", "fp", "tn", "fn",
        _safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_ratio(2 * precision * recall, precision + recall).alias("f1"))


def class_reports(confusions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support of both classes of each ``model``, with their plain
    and their support-weighted means, from confusion counts ``tp``, ``fp``, ``tn``, ``fn``.

    A ratio with a zero denominator is 0.  Means are taken before rounding to 4 decimals."""
    def of_class(hit: str, false: str, missed: str):
        precision = _safe_ratio(F.col(hit), F.col(hit) + F.col(false))
        recall = _safe_ratio(F.col(hit), F.col(hit) + F.col(missed))
        return precision, recall, _safe_ratio(2 * precision * recall, precision + recall), F.col(hit) + F.col(missed)

    def row(label: str, values):
        *ratios, support = values
        return F.struct(F.lit(label).alias("class_label"), *[F.round(v, 4).alias(c) for v, c in zip(ratios, (
            "precision", "recall", "f1_score"))], support.cast("long").alias("support"))

    low, other = of_class("tp", "fp", "fn"), of_class("tn", "fn", "fp")
    total = low[3] + other[3]
    rows = [row("Low Review", low), row("Not Low Review", other),
            row("macro avg", [*[(a + b) / 2 for a, b in zip(low[:3], other)], total]),
            row("weighted avg", [*[_safe_ratio(a * low[3] + b * other[3], total) for a, b in zip(low[:3], other)], total])]
    return confusions.select("model", F.explode(F.array(*rows)).alias("r")).select("model", "r.*")


def rescore_at_threshold(scored: DataFrame, threshold: float,
                         probability: str = "probability") -> DataFrame:
    """Prediction 1 where probability >= threshold, else 0; other columns kept."""
    return scored.withColumn("prediction",
                             (F.col(probability) >= F.lit(threshold)).cast("int"))


def threshold_curve(scored: DataFrame, label: str = LABEL, probability: str = "probability",
                    slices: int | None = None) -> DataFrame:
    """tp and fp when predicting 1 for probability >= t, for every distinct t,
    with P the number of positives.

    Scores are first counted per distinct value, then range-partitioned in
    descending order; running totals are taken inside each slice and shifted by
    the totals of the slices before it (a table of one row per slice), so no
    single task ever holds all the scores."""
    per_value = scored.groupBy(F.col(probability).alias("t")).agg(
        count_where(F.col(label) == 1).alias("pos"), count_where(F.col(label) == 0).alias("neg"))
    n = slices or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = per_value.repartitionByRange(n, F.desc("t")).withColumn(
        "slice", F.spark_partition_id()).checkpoint()  # both uses below must see the same slices
    totals = ranged.groupBy("slice").agg(F.sum("pos").alias("sp"), F.sum("neg").alias("sn"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("slice", F.coalesce(F.sum("sp").over(before), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("sn").over(before), F.lit(0)).alias("on"),
                            F.sum("sp").over(Window.partitionBy()).alias("P"))
    inside = Window.partitionBy("slice").orderBy(F.desc("t")).rowsBetween(
        Window.unboundedPreceding, 0)
    run = ranged.select("t", "slice", F.sum("pos").over(inside).alias("cp"),
                        F.sum("neg").over(inside).alias("cn"))
    return (run.join(F.broadcast(offsets), "slice")
            .select("t", (F.col("cp") + F.col("op")).alias("tp"),
                    (F.col("cn") + F.col("on")).alias("fp"), "P"))


def f1_best_threshold(scored: DataFrame, label: str = LABEL,
                      probability: str = "probability") -> DataFrame:
    """The distinct probability that maximises F1 (ties: the highest one),
    with precision, recall and F1 there.  One row of nulls without positives."""
    curve = threshold_curve(scored, label, probability)
    tp, fp, P = F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("P").cast("double")
    f1 = 2 * tp / (2 * tp + fp + (P - tp))
    scoredc = curve.filter(F.col("P") > 0).select(
        F.struct(f1.alias("f1"), F.col("t").alias("threshold"),
                 (tp / (tp + fp)).alias("precision"), (tp / P).alias("recall")).alias("s"))
    best = scoredc.agg(F.max("s").alias("s"))
    return best.select(F.col("s.threshold").alias("threshold"), F.col("s.precision").alias("precision"),
                       F.col("s.recall").alias("recall"), F.col("s.f1").alias("f1"))
