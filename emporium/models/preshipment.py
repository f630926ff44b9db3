"""Low-review risk at the moment of purchase.

The study's models know how a delivery went; this one flags an order before anything
ships.  Its features are facts of the purchase: where the customer lives, when they
bought, what was promised, what they pay and buy, and the sellers' record up to then.
It learns from orders whose outcome was known before a cutoff, and scores the later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.models.dataset import LABEL, training_tasks
from emporium.models.encode import MISSING_CATEGORY, probability_of_one
from emporium.models.evaluate import rescore_at_threshold
from emporium.operators.history import RECORD, seller_record
from emporium.operators.master import LOW_REVIEW, NO_REVIEW
from emporium.session import ensure_checkpoint_dir

CUTOFF = dt.datetime(2024, 3, 1)
# Columns of the master that are settled when an order is placed.
AT_PURCHASE = ["estimated_delivery_days", "total_payment_value", "payment_row_count", "payment_type_count", "max_installments",
               "item_row_count", "unique_product_count", "unique_seller_count", "total_item_price", "total_freight_value"]
RECORD_FEATURES = ["sellers_orders", "sellers_late_share", "sellers_avg_score", "new_sellers"]
PRODUCT_FEATURES = ["weight_g", "volume_cm3", "photos", "description_length"]
NUMERIC = AT_PURCHASE + RECORD_FEATURES + PRODUCT_FEATURES + ["month", "weekday", "hour", "freight_share"]
CATEGORICAL = ["customer_state", "seller_state", "main_category"]
MISSING = -1.0  # no feature is negative, so trees can part missing values from all others


def _sellers(mp) -> DataFrame:
    """The record of an order's sellers together, and the state of one of them."""
    record = seller_record(mp, from_purchase=True).join(mp.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return record.groupBy("order_id").agg(
        *[F.sum(c).alias(c) for c in RECORD], F.count_if(F.col("prior_orders") == 0).alias("new_sellers"),
        F.min("seller_state").alias("seller_state")).select(
        "order_id", "new_sellers", "seller_state", F.col("prior_orders").alias("sellers_orders"),
        F.try_divide("prior_late_deliveries", "prior_deliveries").alias("sellers_late_share"),
        F.try_divide("prior_score_sum", "prior_reviews").alias("sellers_avg_score"))


def _products(mp) -> DataFrame:
    """Size and description of what an order holds, and the category of its dearest line."""
    products = mp.products.select(
        "product_id", F.col("product_weight_g").alias("weight_g"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume_cm3"),
        F.col("product_photos_qty").alias("photos"), F.col("product_description_length").alias("description_length"),
        F.col("product_category_name").alias("category"))
    return mp.unique_lines.join(products, "product_id", "left").groupBy("order_id").agg(
        F.sum("weight_g").alias("weight_g"), F.sum("volume_cm3").alias("volume_cm3"), F.avg("photos").alias("photos"),
        F.avg("description_length").alias("description_length"),
        F.max(F.struct("price", "category")).getField("category").alias("main_category"))


def with_purchase_features(mp, orders: DataFrame, *kept: str) -> DataFrame:
    """Columns ``kept`` of ``orders``, rows of the master, and all features, without nulls."""
    bought = F.col("order_purchase_timestamp")
    known = (orders.join(_sellers(mp), "order_id", "left").join(_products(mp), "order_id", "left")
             .withColumns({"month": F.month(bought), "weekday": F.weekday(bought), "hour": F.hour(bought),
                           "freight_share": F.try_divide("total_freight_value", "total_order_item_value")}))
    return known.select(*kept, *[F.coalesce(c, F.lit(MISSING_CATEGORY)).alias(c) for c in CATEGORICAL],
                        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in NUMERIC])


def purchase_facts(mp) -> DataFrame:
    """One row per reviewed order: label, purchase time, last review answer and features."""
    orders = (mp.master.filter(F.col("review_group") != NO_REVIEW)
              .join(mp.review_summary.select("order_id", F.col("last_review_answer_date").alias("answered")), "order_id")
              .withColumns({LABEL: (F.col("review_group") == LOW_REVIEW).cast("int"), "bought": F.col("order_purchase_timestamp")}))
    return with_purchase_features(mp, orders, "order_id", LABEL, "bought", "answered")


def merge_rare(train: DataFrame, scored: DataFrame, categories: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with all but the most frequent values of each text feature of ``train``
    made one value, so that ``categories`` are left."""
    for c in CATEGORICAL:  # at most ``categories`` rows each
        frequent = train.groupBy(c).count().orderBy(F.desc("count"), c).limit(categories - 1).select(F.col(c).alias("_frequent"))
        train, scored = (df.join(F.broadcast(frequent), F.col(c) == F.col("_frequent"), "left")
                         .drop(c).withColumnRenamed("_frequent", c).fillna("", subset=[c]) for df in (train, scored))
    return train, scored


def dealt_alike(train: DataFrame, rows: int) -> DataFrame:
    """``train`` in partitions that depend on its rows only.  Trees draw their rows by
    partition: equal tables must be dealt alike for equal trees."""
    parts = training_tasks(rows, train.sparkSession.sparkContext.defaultParallelism)
    return train.repartition(parts, "order_id").sortWithinPartitions("order_id")


def feature_stages(numeric: list[str]) -> list:
    """Pipeline stages that turn text features and ``numeric`` ones into a vector."""
    indexed = [f"{c}_index" for c in CATEGORICAL]
    return [StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            VectorAssembler(inputCols=indexed + numeric, outputCol="features")]


def preshipment_low_review(mp, cutoff: dt.datetime = CUTOFF, trees: int = 100, depth: int = 8, seed: int = 42,
                           categories: int = 127) -> DataFrame:
    """Probability of a low review for every reviewed order purchased from ``cutoff`` on.

    The forest learns from orders purchased and reviewed to the last before it.  Only the
    ``categories`` most frequent values of a text feature are told apart; rarer and unseen
    ones count as one.  Where earlier orders have one outcome or none, all orders get
    the share of low reviews among them, or 0."""
    ensure_checkpoint_dir(mp.spark)
    facts = purchase_facts(mp).checkpoint()
    before = F.lit(cutoff).cast("timestamp_ntz")
    train = facts.filter((F.col("bought") < before) & (F.col("answered") < before))
    scored = facts.filter(F.col("bought") >= before)
    rows, low = train.agg(F.count("*"), F.sum(LABEL)).first()
    if not rows or low in (0, rows):
        return rescore_at_threshold(scored.select("order_id", LABEL, F.lit((low or 0) / max(rows, 1)).alias("probability")), 0.5)
    train, scored = merge_rare(train, scored, categories)
    forest = RandomForestClassifier(labelCol=LABEL, numTrees=trees, maxDepth=depth, maxBins=categories + 1, seed=seed,
                                    minInstancesPerNode=10, featureSubsetStrategy="onethird", cacheNodeIds=True)
    model = Pipeline(stages=[*feature_stages(NUMERIC), forest]).fit(dealt_alike(train, rows))
    found = model.transform(scored).select("order_id", LABEL, probability_of_one().alias("probability"))
    return rescore_at_threshold(found, 0.5)
