"""Late deliveries and low reviews beyond what place, month and delay explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import money_sum
from emporium.operators.common import delivered_dated
from emporium.operators.delivery import delay_bucket_order
from emporium.operators.master import ORDERS_MASTER_CTE

PAGES = {"seller": "seller_id", "product": "product_id", "category": "category_name_clean"}


def _expectations(mp) -> DataFrame:
    """Delivered orders with the late share of their state and month, and the low-review
    share of their delay."""
    orders = delivered_dated(mp.master).select(
        "order_id", "is_late", F.struct("customer_state", "purchase_year", "purchase_month").alias("setting"),
        F.coalesce(delay_bucket_order(), F.lit(0)).alias("delay"),
        (F.col("review_group") != "No Review").alias("reviewed"), (F.col("review_group") == "Low Review").alias("low"))
    late = orders.groupBy("setting").agg(F.avg("is_late").alias("expected_late"))
    low = orders.filter("reviewed").groupBy("delay").agg(F.avg(F.col("low").cast("int")).alias("low_share"))
    return (orders.join(late, "setting").join(F.broadcast(low), "delay", "left")  # one row per delay bucket
            .select("order_id", "is_late", "reviewed", "low", "expected_late", F.when(F.col("reviewed"), F.col("low_share")).alias("expected_low")))


def risk_items(mp) -> DataFrame:
    """For each seller, product and category with a delivered order: late orders and low
    reviews, how many of each its orders' settings let expect, and its revenue in them.

    An order counts once for an item, however many of its lines the item has."""
    categories = mp.product_categories.select("product_id", "category_name_clean")
    lines = mp.unique_lines.join(_expectations(mp), "order_id").join(categories, "product_id", "left")
    items = lines.select("*", F.explode(F.array(*[
        F.struct(F.lit(page).alias("page"), F.col(column).alias("item")) for page, column in PAGES.items()])).alias("i"))
    facts = ["is_late", "reviewed", "low", "expected_late", "expected_low"]
    orders = (items.filter("i.page <> 'category' or i.item is not null").groupBy("i.page", "i.item", "order_id")
              .agg(*[F.first(c).alias(c) for c in facts], money_sum(F.col("price") + F.col("freight_value")).alias("revenue")))
    return orders.groupBy("page", "item").agg(
        F.count("*").alias("orders"), F.count_if(F.col("is_late") == 1).alias("late_orders"), F.sum("expected_late").alias("expected_late"),
        F.count_if("reviewed").alias("reviewed_orders"), F.count_if("low").alias("low_reviews"),
        F.coalesce(F.sum("expected_low"), F.lit(0.0)).alias("expected_low"), money_sum("revenue").alias("item_revenue"))


RISK_PAGES_SQL = ORDERS_MASTER_CTE + """,
based AS (SELECT *, CASE WHEN delay_days < -7 THEN 1 WHEN delay_days < 0 THEN 2 WHEN delay_days = 0 THEN 3 WHEN delay_days <= 3 THEN 4
                     WHEN delay_days <= 7 THEN 5 WHEN delay_days > 7 THEN 6 END AS delay, review_group <> 'No Review' AS reviewed,
             review_group = 'Low Review' AS low
      FROM orders_master WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
expected AS (SELECT *, avg(is_late) OVER (PARTITION BY customer_state, purchase_year, purchase_month) AS expected_late,
             CASE WHEN reviewed THEN avg(low::INTEGER) OVER (PARTITION BY delay, reviewed) END AS expected_low FROM based),
goods AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_lines),
shares AS (SELECT 'seller' AS page, seller_id AS item, order_id, price + freight_value AS revenue FROM goods
      UNION ALL SELECT 'product', product_id, order_id, price + freight_value FROM goods
      UNION ALL SELECT 'category', category_name_clean, order_id, price + freight_value FROM goods JOIN pc USING (product_id)
      WHERE category_name_clean IS NOT NULL),
sold AS (SELECT page, item, order_id, sum(revenue) AS revenue FROM shares GROUP BY ALL)
SELECT page, item, count(*) AS orders, count(*) FILTER (is_late = 1) AS late_orders, sum(expected_late) AS expected_late,
       count(*) FILTER (reviewed) AS reviewed_orders, count(*) FILTER (low) AS low_reviews, coalesce(sum(expected_low), 0) AS expected_low,
       sum(revenue)::DECIMAL(18,2) AS item_revenue FROM sold JOIN expected USING (order_id) GROUP BY page, item"""
