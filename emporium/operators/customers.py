"""Who the customers are and what they write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import money_sum, pct2
from emporium.functions.running import quantile_cuts, totals_before
from emporium.operators.common import LATE, ON_TIME, delivered_dated, is_late
from emporium.operators.master import ORDERS_MASTER_CTE
from emporium.session import ensure_checkpoint_dir


def customer_totals(mp) -> DataFrame:
    """Orders, last purchase and exact spending of each person with an order.

    A person can have several customer ids, one per order.  Orders without a customer
    row belong to nobody."""
    orders = mp.orders.select("order_id", "customer_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    persons = mp.customers.select("customer_id", "customer_unique_id")
    return (orders.join(mp.payment_summary.select("order_id", "total_payment_value"), "order_id", "left")
            .join(persons, "customer_id").groupBy("customer_unique_id").agg(
                F.count("*").alias("orders"), F.max("order_purchase_timestamp").alias("last_purchase"),
                F.coalesce(money_sum("total_payment_value"), F.lit(0).cast("decimal(18,2)")).alias("total_spent")))


def customer_segments(mp, scores: int = 5) -> DataFrame:
    """Persons scored from 1 to ``scores`` by how recently, how often and for how much
    they bought; the highest is best.

    A score says which share of all persons lies strictly below, in steps of
    1/``scores``, so equal persons score alike.  ``segment`` joins the three."""
    ensure_checkpoint_dir(mp.spark)
    totals = customer_totals(mp).checkpoint()
    scored = totals
    for column, name in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("total_spent", "monetary_score")):
        cuts = quantile_cuts(totals, column, scores).toDF("cuts")  # one row of at most ``scores`` values
        below = F.size(F.filter("cuts", lambda cut: cut < F.col(column)))
        scored = scored.join(F.broadcast(cuts)).withColumn(name, 1 + below).drop("cuts")
    return scored.withColumn("segment", F.concat(*[F.col(c).cast("string") for c in (
        "recency_score", "frequency_score", "monetary_score")]))


CUSTOMER_SEGMENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
t AS (SELECT customer_unique_id, count(*) AS orders, max(order_purchase_timestamp) AS last_purchase,
             coalesce(sum(paid), 0)::DECIMAL(18,2) AS total_spent
      FROM o JOIN shop_customers USING (customer_id) LEFT JOIN p USING (order_id) GROUP BY 1),
s AS (SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER AS recency_score,
             (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
             (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS monetary_score FROM t)
SELECT *, concat(recency_score, frequency_score, monetary_score) AS segment FROM s"""


def low_review_words(mp, low: int = 2) -> DataFrame:
    """For each word of review titles and messages, how many reviews use it, how many of
    these score ``low`` or less, and how that share compares with all reviews' (``lift``).

    Words are runs of letters with their accents, in lower case.  A review counts once
    for each of its words; reviews without any word don't count."""
    def found(column: str):
        return F.coalesce(F.regexp_extract_all(column, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.array().cast("array<string>"))

    used = mp.reviews.select((F.col("review_score") <= low).alias("is_low"), F.array_distinct(F.transform(
        F.concat(found("review_comment_title"), found("review_comment_message")), F.lower)).alias("words"))
    usual = used.filter(F.size("words") > 0).agg(F.avg(F.col("is_low").cast("int")).alias("usual"))
    words = used.select("is_low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.count_if("is_low").alias("low_reviews"))
    share = F.col("low_reviews") / F.col("reviews")
    return words.join(F.broadcast(usual)).select(
        "word", "reviews", "low_reviews", share.alias("low_share"), F.when(F.col("usual") > 0, share / F.col("usual")).alias("lift"))


LOW_REVIEW_WORDS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS n, review_score <= 2 AS low, review_comment_title AS a, review_comment_message AS b
           FROM order_reviews),
w AS (SELECT DISTINCT n, low, lower(unnest(regexp_extract_all(coalesce(a, ''), '[\p{L}\p{M}]+')
                                           || regexp_extract_all(coalesce(b, ''), '[\p{L}\p{M}]+'))) AS word FROM r),
u AS (SELECT avg(low::INTEGER) AS usual FROM (SELECT DISTINCT n, low FROM w))
SELECT word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, count(*) FILTER (low) / count(*) AS low_share,
       CASE WHEN usual > 0 THEN count(*) FILTER (low) / count(*) / usual END AS lift
FROM w, u GROUP BY word, usual"""


def repurchase_after_delivery(mp, days: int = 180) -> DataFrame:
    """How often people order again within ``days`` of a delivery, by whether it was late
    and how the order was reviewed.

    Deliveries less than ``days`` before the last purchase are left out, since their time
    isn't over.  Each delivery asks how many purchases its person had made by then and
    ``days`` later; running totals answer that without pairing anyone's orders."""
    persons = mp.customers.select("customer_id", F.col("customer_unique_id").alias("person")).distinct()
    bought = (mp.orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
              .dropDuplicates(["order_id"]).join(persons, "customer_id"))
    last = mp.orders.agg(F.max("order_purchase_timestamp").alias("last"))
    watched = F.make_dt_interval(F.lit(days))
    start, end = F.col("order_delivered_customer_date"), F.col("order_delivered_customer_date") + watched
    deliveries = (delivered_dated(mp.master).join(F.broadcast(last), end <= F.col("last")).select(
        "order_id", F.when(is_late(), LATE).otherwise(ON_TIME).alias("delivery_status"), "review_group", start.alias("start"), end.alias("end"))
        .join(bought, "order_id"))
    own = ((F.col("at") > F.col("start")) & (F.col("at") <= F.col("end"))).cast("long")  # wrong dates: bought after its delivery
    asked = deliveries.select("person", "order_id", "delivery_status", "review_group", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("sign"), F.lit(0).cast("long").alias("own")),
        F.struct(F.col("end").alias("at"), F.lit(1).alias("sign"), own.alias("own")))).alias("ask")).select("*", "ask.*").drop("ask")
    events = bought.select("person", "at", F.lit(0).alias("sign"), F.lit(1).cast("long").alias("purchase")).unionByName(
        asked.withColumn("purchase", F.lit(0).cast("long")), allowMissingColumns=True)
    counted = totals_before(events, ["person"], [F.asc("at"), F.desc("purchase")], {"purchases": "purchase"}).filter("sign <> 0")
    again = counted.groupBy("order_id", "delivery_status", "review_group").agg(F.sum(F.expr("sign * purchases - own")).alias("later"))
    return again.groupBy("delivery_status", "review_group").agg(
        F.count("*").alias("deliveries"), F.count_if(F.col("later") > 0).alias("repurchases")).withColumn(
        "repurchase_rate", pct2("repurchases", "deliveries"))


REPURCHASE_SQL = ORDERS_MASTER_CTE + """,
b AS (SELECT DISTINCT order_id, customer_unique_id AS person, order_purchase_timestamp AS at FROM shop_orders JOIN shop_customers USING (customer_id)),
d AS (SELECT order_id, person, CASE WHEN is_late = 1 THEN 'Late' ELSE 'On Time' END AS delivery_status, review_group, order_delivered_customer_date AS start
      FROM orders_master JOIN b USING (order_id) WHERE order_status = 'delivered'
      AND order_delivered_customer_date + INTERVAL 180 DAY <= (SELECT max(order_purchase_timestamp) FROM shop_orders)),
r AS (SELECT *, EXISTS (SELECT 1 FROM b WHERE b.person = d.person AND b.order_id <> d.order_id AND b.at > d.start
                        AND b.at <= d.start + INTERVAL 180 DAY) AS again FROM d)
SELECT delivery_status, review_group, count(*) AS deliveries, count(*) FILTER (again) AS repurchases,
       round(100.0 * count(*) FILTER (again) / count(*), 2)::DOUBLE AS repurchase_rate FROM r GROUP BY 1, 2"""


def also_bought(mp) -> DataFrame:
    """Pairs of products that the same people bought, in one order or in several.

    ``lift`` compares the common buyers with those that chance would give.  People and
    products are paired once each before products meet, so repeated purchases cost nothing."""
    ensure_checkpoint_dir(mp.spark)
    persons = mp.customers.select("customer_id", "customer_unique_id")
    bought = (mp.order_lines.select("order_id", "product_id").distinct().join(mp.orders.select("order_id", "customer_id").distinct(), "order_id")
              .join(persons, "customer_id").select(F.col("customer_unique_id").alias("person"), "product_id").distinct().checkpoint())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    everyone = bought.agg(F.count_distinct("person").alias("n"))
    known = bought.join(buyers, "product_id")
    pairs = (known.toDF("product_a", "person", "buyers_a").join(known.toDF("product_b", "person", "buyers_b"), "person")
             .filter("product_a < product_b").groupBy("product_a", "product_b", "buyers_a", "buyers_b").agg(F.count("*").alias("common_buyers")))
    return pairs.join(F.broadcast(everyone)).select("product_a", "product_b", "common_buyers", "buyers_a", "buyers_b", (
        (F.col("common_buyers") * F.col("n")).cast("double") / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift"))


ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT customer_unique_id AS person, product_id FROM order_lines JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)),
c AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS common_buyers
      FROM b x JOIN b y ON x.person = y.person AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, common_buyers, ca.buyers AS buyers_a, cb.buyers AS buyers_b,
       (common_buyers * (SELECT count(DISTINCT person) FROM b))::DOUBLE / (ca.buyers * cb.buyers) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b"""
