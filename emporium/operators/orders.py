"""Open orders by day, and payments that differ from what was due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exact import money_sum
from emporium.operators.common import CANCELED, DELIVERED


def payment_reconciliation(mp) -> DataFrame:
    """Orders whose payments don't equal the price and freight of their lines.

    ``difference`` is negative where too little was paid.  Lines and payments are summed
    in one grouping, so orders that have only one of them need no outer join."""
    due = mp.unique_lines.select("order_id", (F.col("price") + F.col("freight_value")).alias("due"))
    paid = mp.payments.select("order_id", F.col("payment_value").alias("paid"), "payment_installments")
    sums = due.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        money_sum("due").alias("amount_due"), money_sum("paid").alias("amount_paid"),
        F.max("payment_installments").alias("max_installments"))
    nothing = F.lit(0).cast("decimal(18,2)")
    difference = (F.coalesce("amount_paid", nothing) - F.coalesce("amount_due", nothing)).cast("decimal(18,2)")
    status = mp.orders.select("order_id", "order_status").dropDuplicates(["order_id"])
    return (sums.withColumn("difference", difference).filter("difference <> 0").join(status, "order_id", "left")
            .select("order_id", "order_status", "amount_due", "amount_paid", "difference", "max_installments"))


PAYMENT_RECONCILIATION_SQL = """
WITH d AS (SELECT order_id, sum(price + freight_value) AS due FROM (
               SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_lines) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS most FROM order_payments GROUP BY 1)
SELECT order_id, order_status, due::DECIMAL(18,2) AS amount_due, paid::DECIMAL(18,2) AS amount_paid,
       (coalesce(paid, 0) - coalesce(due, 0))::DECIMAL(18,2) AS difference, most AS max_installments
FROM d FULL JOIN p USING (order_id) LEFT JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) USING (order_id)
WHERE coalesce(paid, 0) <> coalesce(due, 0)"""


STAGES = ("open_orders", "awaiting_approval", "awaiting_handover", "in_transit", "overdue_orders")


def daily_open_orders(mp) -> DataFrame:
    """For each day from the first to the last purchase, the orders open at its end, by
    stage, and those past their promised date.

    Each order adds one to a stage on the day it enters it and takes one away on the day
    it leaves.  Only these changes, summed by day, are added up along the calendar, so the
    work doesn't grow with the time that orders stay open.  Canceled and unavailable orders,
    and delivered ones without a delivery date, don't count."""
    status = F.coalesce("order_status", F.lit(""))
    counted = mp.orders.dropDuplicates(["order_id"]).filter(
        F.col("order_purchase_timestamp").isNotNull() & ~status.isin(CANCELED, "unavailable")
        & ~((status == DELIVERED) & F.col("order_delivered_customer_date").isNull()))

    def day(column: str) -> Column:  # what has not happened lies after all days
        return F.coalesce(F.to_date(column), F.lit("9999-12-31").cast("date"))

    bought, delivered = day("order_purchase_timestamp"), day("order_delivered_customer_date")
    handed = F.least(F.greatest(bought, day("order_delivered_carrier_date")), delivered)
    approved = F.least(F.greatest(bought, day("order_approved_at")), handed)
    promised = F.greatest(bought, day("order_estimated_delivery_date"))
    spans = dict(zip(STAGES, ((bought, delivered), (bought, approved), (approved, handed), (handed, delivered), (promised, delivered))))
    changes = counted.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"), at.alias("day"), F.when(start < end, sign).otherwise(0).alias("change"))
        for stage, (start, end) in spans.items() for at, sign in ((start, 1), (end, -1))])).alias("c")).select("c.*").filter("change <> 0")
    by_day = changes.groupBy("day").agg(*[F.sum(F.when(F.col("stage") == s, F.col("change")).otherwise(0)).alias(s) for s in STAGES])
    calendar = counted.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # over one row per calendar day
    return calendar.join(by_day, "day", "left").select("day", *[F.sum(F.coalesce(s, F.lit(0))).over(so_far).alias(s) for s in STAGES])


DAILY_OPEN_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) *, coalesce(order_delivered_customer_date, 'infinity'::TIMESTAMP) AS delivered,
                  coalesce(order_delivered_carrier_date, 'infinity'::TIMESTAMP) AS handed, coalesce(order_approved_at, 'infinity'::TIMESTAMP) AS approved
           FROM shop_orders WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
           AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
d AS (SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS day FROM o),
j AS (SELECT day::DATE AS day, day + INTERVAL 1 DAY AS close, o.* FROM d LEFT JOIN o
      ON order_purchase_timestamp < day + INTERVAL 1 DAY AND delivered >= day + INTERVAL 1 DAY)
SELECT day, count(order_id) AS open_orders, count(order_id) FILTER (handed >= close AND approved >= close) AS awaiting_approval,
       count(order_id) FILTER (handed >= close AND approved < close) AS awaiting_handover, count(order_id) FILTER (handed < close) AS in_transit,
       count(order_id) FILTER (order_estimated_delivery_date < close) AS overdue_orders FROM j GROUP BY day"""
