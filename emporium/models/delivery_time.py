"""How long a delivery will take, as seen at purchase.

A forest learns delivery times from orders delivered before a cutoff.  Part of these are
held back: how far their deliveries outlasted the forecast sets the days to promise."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.models.preshipment import CUTOFF, NUMERIC, dealt_alike, feature_stages, merge_rare, with_purchase_features
from emporium.session import ensure_checkpoint_dir

# The promised date is today's forecast, which this one is to replace.
FEATURES = [c for c in NUMERIC if c != "estimated_delivery_days"]


def delivery_time_forecast(mp, cutoff: dt.datetime = CUTOFF, kept: float = 0.9, settling_days: int = 45, trees: int = 60,
                           depth: int = 9, seed: int = 42, categories: int = 127) -> DataFrame:
    """For every order purchased from ``cutoff`` on: the days its delivery took, if it has
    ended, those expected at purchase, and those within which a share of ``kept`` arrives.

    Of orders purchased in the last ``settling_days`` before the cutoff, only the quick ones
    have arrived by then, so none of them are learned from.  Without any order to learn from,
    forecasts are 0."""
    ensure_checkpoint_dir(mp.spark)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    settled = F.lit(cutoff - dt.timedelta(days=settling_days)).cast("timestamp_ntz")
    orders = mp.master.withColumns({"bought": F.col("order_purchase_timestamp"), "delivered": F.col("order_delivered_customer_date")})
    facts = with_purchase_features(mp, orders, "order_id", "bought", "delivered", "delivery_days").checkpoint()
    scored = facts.filter(F.col("bought") >= limit)
    known = facts.filter((F.col("bought") < settled) & (F.col("delivered") < limit) & (F.col("delivery_days") >= 0))
    held_back = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    rows = known.filter(~held_back).count()
    if not rows:
        return scored.select("order_id", "delivery_days", F.lit(0.0).alias("expected_days"), F.lit(0.0).alias("promised_days"))
    train, others = merge_rare(known.filter(~held_back), scored.unionByName(known.filter(held_back)), categories)
    forest = RandomForestRegressor(labelCol="delivery_days", predictionCol="expected_days", numTrees=trees, maxDepth=depth,
                                   maxBins=categories + 1, seed=seed, minInstancesPerNode=10, featureSubsetStrategy="onethird", cacheNodeIds=True)
    model = Pipeline(stages=[*feature_stages(FEATURES), forest]).fit(dealt_alike(train, rows))
    found = model.transform(others).select("order_id", "bought", "delivery_days", "expected_days")
    # Longer forecasts are missed by more days, so the margin is a factor.
    margin = found.filter(F.col("bought") < limit).agg(F.coalesce(F.percentile_approx(
        F.try_divide("delivery_days", "expected_days"), kept, 10000), F.lit(1.0)).alias("margin"))
    return found.filter(F.col("bought") >= limit).join(F.broadcast(margin)).select(
        "order_id", "delivery_days", "expected_days", (F.col("expected_days") * F.col("margin")).alias("promised_days"))
