"""Model set, features and the stratified train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exact import pct1, pct2
from emporium.operators.master import LOW_REVIEW, NO_REVIEW

CATEGORICAL = ["order_status", "customer_state"]
NUMERIC = [
    "purchase_year", "purchase_month", "delivery_days", "estimated_delivery_days", "delay_days",
    "is_late", "total_payment_value", "payment_row_count", "payment_type_count",
    "max_installments", "item_row_count", "unique_product_count", "unique_seller_count",
    "total_item_price", "total_freight_value", "total_order_item_value",
]
FEATURES = CATEGORICAL + NUMERIC
# Columns that restate the label; they must never be features.
LEAKAGE = ["avg_review_score", "review_count", "review_group"]
LABEL = "low_review_flag"

assert not set(FEATURES) & set(LEAKAGE)

# Spark's forests keep about 1.5 KB a row in memory, which a task reads at every tree level.
ROWS_PER_TASK = 100_000


def training_tasks(rows: int, cores: int) -> int:
    """Partitions for rows that models learn from: one per core at least, and more where
    there are many rows, so that no task's share grows with the table."""
    return max(cores, -(-rows // ROWS_PER_TASK))


def model_set(master: DataFrame) -> DataFrame:
    """Reviewed orders with the label and the 18 features (numerics as double)."""
    rows = master.filter(F.col("review_group") != NO_REVIEW)
    return rows.select(
        "order_id",
        (F.col("review_group") == LOW_REVIEW).cast("int").alias(LABEL),
        *[F.col(c) for c in CATEGORICAL],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def assign_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2,
                 bucket_bits: int = 20) -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly round(test_fraction * n) orders
    of each label class go to test, chosen by a seeded hash of order_id.

    The assignment depends only on the ids, the seed and the class sizes, never
    on partitioning.  Orders are ranked by (hash, order_id) within their class
    without a class-wide sort: the top ``bucket_bits`` bits of the hash give
    at most 2^bucket_bits buckets per class, whose counts form a small table
    with running totals; only the one bucket that straddles the cut is ranked
    row by row."""
    h = F.xxhash64(F.col("order_id"), F.lit(seed))
    keyed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    counts = keyed.groupBy(LABEL, "_b").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(LABEL).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_through", F.sum("_n").over(run))
    totals = counts.groupBy(LABEL).agg(F.sum("_n").alias("_total"))
    target = totals.withColumn("_target", F.floor(F.col("_total") * test_fraction + 0.5))
    cut = (cum.join(target, LABEL)
           .filter((F.col("_through") - F.col("_n") < F.col("_target"))
                   & (F.col("_through") >= F.col("_target")))
           .select(LABEL, F.col("_b").alias("_cut"),
                   (F.col("_target") - (F.col("_through") - F.col("_n"))).alias("_take")))
    # In the bucket of the cut, the last test order of each class tells the others apart.
    # Both tables have at most one row per class.
    place = F.struct("_h", "order_id")
    rank = F.row_number().over(Window.partitionBy(LABEL).orderBy("_h", "order_id"))
    last = (keyed.join(F.broadcast(cut), LABEL).filter(F.col("_b") == F.col("_cut")).withColumn("_rank", rank)
            .filter(F.col("_rank") == F.col("_take")).select(LABEL, "_cut", place.alias("_last")))
    is_test = (F.col("_b") < F.col("_cut")) | ((F.col("_b") == F.col("_cut")) & (place <= F.col("_last")))
    return keyed.join(F.broadcast(last), LABEL, "left").withColumn(
        "split", F.when(F.coalesce(is_test, F.lit(False)), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_b", "_cut", "_last")


def label_counts(split_set: DataFrame) -> DataFrame:
    """Orders and share per label, for all orders and for train and test."""
    per = split_set.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("orders"))
    all_rows = per.groupBy(LABEL).agg(F.sum("orders").alias("orders")).withColumn(
        "split", F.lit("all"))
    both = per.unionByName(all_rows)
    share = pct1(F.col("orders"), F.sum("orders").over(Window.partitionBy("split")))
    return both.select(F.col("split").alias("subset"), F.col(LABEL).cast("int").alias(LABEL),
                       F.col("orders").cast("long").alias("orders"), share.alias("percent"))


def feature_missing_profile(mset: DataFrame) -> DataFrame:
    """Missing count and percent of each feature, most missing first."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        (F.count(F.lit(1)) - F.count(c)).alias(c) for c in FEATURES]
    stats = mset.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("missing_count"),
                     pct2(F.col(c), F.col("_rows")).alias("missing_percent")) for c in FEATURES]
    return (stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .orderBy(F.desc("missing_count"), F.asc("feature")))


def train_feature_medians(train: DataFrame, relative_error: float = 0.0005) -> DataFrame:
    """Approximate median of each numeric feature over the train rows, in one pass
    (rank error at most ``relative_error`` of the row count)."""
    accuracy = int(round(1 / relative_error))
    stats = train.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in NUMERIC])
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("median"))
            for c in NUMERIC]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
