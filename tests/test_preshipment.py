"""The risk of a low review at purchase."""

import datetime as dt

from pyspark.sql import functions as F

from emporium import Marketplace
from emporium.models.dataset import LABEL
from emporium.models.preshipment import CUTOFF, preshipment_low_review
from tests.fixtures import marketplace, order, review, ts


def test_flagged_orders_get_higher_probabilities(mp001):
    means = dict(preshipment_low_review(mp001, trees=40).groupBy(LABEL).agg(F.avg("probability")).collect())
    assert means[1] > 1.2 * means[0]


def test_outcome_of_an_order_does_not_change_its_probability(spark, sf0001):
    mp = Marketplace.open(spark, sf0001)
    before = {r.order_id: r for r in preshipment_low_review(mp, trees=10).collect()}
    assert set(before) == {r[0] for r in mp.master.filter((F.col("order_purchase_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz"))
                                                          & F.col("avg_review_score").isNotNull()).select("order_id").collect()}
    chosen = min(before)
    own = F.col("order_id") == chosen
    early = F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")
    dates = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    orders = mp.orders.withColumns({**{c: F.when(own, early).otherwise(F.col(c)) for c in dates},
                                    "order_status": F.when(own, "lost").otherwise(F.col("order_status"))})
    flipped = 5 if before[chosen][LABEL] else 1
    reviews = mp.reviews.withColumns({"review_score": F.when(own, flipped).otherwise(F.col("review_score")),
                                      "review_answer_timestamp": F.when(own, early).otherwise(F.col("review_answer_timestamp"))})
    after = {r.order_id: r for r in preshipment_low_review(mp.replace(shop_orders=orders, order_reviews=reviews), trees=10).collect()}
    assert after[chosen][LABEL] == 1 - before[chosen][LABEL]
    assert after[chosen].probability == before[chosen].probability


def test_orders_with_unknown_facts_are_scored(spark, sf0001):
    mp = Marketplace.open(spark, sf0001)
    bare = spark.createDataFrame([order("bare", purchase=dt.datetime(2024, 5, 1))], mp.orders.schema)
    tables = dict(shop_orders=mp.orders.union(bare), order_reviews=mp.reviews.union(spark.createDataFrame([review("bare", 1)], mp.reviews.schema)))
    row = preshipment_low_review(mp.replace(**tables), trees=5).filter("order_id = 'bare'").first()
    assert 0 <= row.probability <= 1 and row[LABEL] == 1


def test_without_earlier_outcomes(spark):
    late = [order(o, purchase=CUTOFF) for o in "ab"]
    mp = marketplace(spark, shop_orders=late, order_reviews=[review("a", 1), review("b", 5)])
    assert sorted(map(tuple, preshipment_low_review(mp).collect())) == [("a", 1, 0.0, 0), ("b", 0, 0.0, 0)]
    mp = marketplace(spark, shop_orders=late + [order("c", purchase=ts(0))], order_reviews=[review(o, 1) for o in "abc"])
    assert {r.probability for r in preshipment_low_review(mp).collect()} == {1.0}
