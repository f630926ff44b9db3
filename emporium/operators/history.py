"""What was known of a seller at a given moment.

All events of a seller (purchases, deliveries, review answers) lie on one time line.
They are summed per seller and moment, and running totals up to each moment give the
record as it stood there.  The time line is dealt into slices, so a seller with a large
share of all orders is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import r2_ratio
from emporium.functions.running import totals_before

RECORD = ["prior_orders", "prior_deliveries", "prior_late_deliveries", "prior_reviews", "prior_score_sum"]


def _events(rows: DataFrame, at: Column, **counts: Column) -> DataFrame:
    """Rows as events of their seller, each adding to some parts of the record."""
    return rows.select("seller_id", at.alias("at"), *[counts.get(c, F.lit(0)).cast("long").alias(c) for c in RECORD])


def seller_record(mp, from_purchase: bool = False) -> DataFrame:
    """For each order and each seller with lines in it, the seller's record strictly
    before the purchase, as whole numbers.

    With ``from_purchase``, what is dated before its own order's purchase counts
    from that purchase on, so that nothing of an order can enter its own record."""
    orders = mp.orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                              "order_estimated_delivery_date").dropDuplicates(["order_id"])
    pairs = mp.order_lines.select("order_id", "seller_id").distinct().join(orders, "order_id")
    answers = mp.reviews.groupBy("order_id", "review_answer_timestamp").agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")

    def moment(at: str) -> Column:
        return F.greatest(at, bought) if from_purchase else F.col(at)

    one = F.lit(1)
    events = (
        _events(pairs, bought, prior_orders=one)
        .unionByName(_events(pairs.filter(delivered.isNotNull()), moment("order_delivered_customer_date"), prior_deliveries=one,
                             prior_late_deliveries=F.when(delivered > F.col("order_estimated_delivery_date"), 1).otherwise(0)))
        .unionByName(_events(pairs.join(answers, "order_id"), moment("review_answer_timestamp"),
                             prior_reviews=F.col("reviews"), prior_score_sum=F.col("score"))))
    moments = events.groupBy("seller_id", "at").agg(*[F.sum(c).alias(f"{c}_here") for c in RECORD])
    record = totals_before(moments, ["seller_id"], [F.asc("at")], {c: f"{c}_here" for c in RECORD})
    return (pairs.select("order_id", "seller_id", bought.alias("at"))
            .join(record.select("seller_id", "at", *RECORD), ["seller_id", "at"])
            .select("order_id", "seller_id", *RECORD))


def seller_history_at_purchase(mp) -> DataFrame:
    """Each seller's orders, deliveries, late deliveries, reviews and mean score as they
    stood when an order with lines of that seller was placed.

    Only what is dated before the purchase counts, so the row never changes later."""
    return seller_record(mp).select("order_id", "seller_id", *RECORD[:-1],
                                    r2_ratio("prior_score_sum", "prior_reviews").alias("prior_avg_score"))


def _history_sql() -> str:
    from emporium.functions.sqltext import mean_int
    return f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
pairs AS (SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d,
                 order_estimated_delivery_date AS e
          FROM order_lines JOIN o USING (order_id)),
h AS (SELECT a.order_id, a.seller_id, count(*) FILTER (b.t < a.t) AS prior_orders,
             count(*) FILTER (b.d < a.t) AS prior_deliveries,
             count(*) FILTER (b.d < a.t AND b.d > b.e) AS prior_late_deliveries
      FROM pairs a JOIN pairs b USING (seller_id) GROUP BY ALL),
r AS (SELECT a.order_id, a.seller_id, count(*) AS prior_reviews, {mean_int('review_score')} AS prior_avg_score
      FROM pairs a JOIN pairs b USING (seller_id) JOIN order_reviews v ON v.order_id = b.order_id
      WHERE v.review_answer_timestamp < a.t GROUP BY ALL)
SELECT order_id, seller_id, prior_orders, prior_deliveries, prior_late_deliveries,
       coalesce(prior_reviews, 0) AS prior_reviews, prior_avg_score
FROM h LEFT JOIN r USING (order_id, seller_id)"""


# The same result in plain SQL, comparing every pair of a seller's orders.
SELLER_HISTORY_SQL = _history_sql()
