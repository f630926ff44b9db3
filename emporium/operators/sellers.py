"""Seller and seller-category analysis.

Seller revenue and scores are item-line based (each line carries its order's
mean review score, so an order with two lines of a seller weighs twice).
Delivery rates instead count each (seller, order) pair once: lines are first
summed per pair, then joined to the delivered orders of the master.  A single
seller can hold a large share of all lines; every per-seller figure is a sum
or count that Spark pre-aggregates inside each task before the shuffle, and
distinct counts are split into (seller, value) pairs first, so no task ever
sees a seller's raw lines in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_hundredths, money_sum, pct2
from emporium.operators.common import count_where, delivered_dated, is_late, min_rows, top



def _line_revenue():
    """Item revenue of a line: price plus freight."""
    return F.col("price") + F.col("freight_value")


def _seller_location(mp) -> DataFrame:
    return mp.sellers.select("seller_id", "seller_city", "seller_state")


def seller_line_metrics(mp) -> DataFrame:
    """Per seller: lines, distinct orders and products, exact sums and the
    line-weighted mean score."""
    return mp.line_facts.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("product_id").alias("unique_products"),
        money_sum("price").alias("total_item_price"),
        money_sum("freight_value").alias("total_freight_value"),
        money_sum(_line_revenue()).alias("total_item_revenue"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))


def top_sellers_by_revenue(mp, min_orders: int = 50, n: int = 15) -> DataFrame:
    """Sellers with enough orders and the highest item revenue."""
    return top(min_rows(seller_line_metrics(mp), "total_orders", min_orders), n,
               F.desc("total_item_revenue"), F.asc("seller_id"))


def lowest_scored_sellers(mp, min_orders: int = 50, n: int = 15) -> DataFrame:
    """Sellers with enough orders and the lowest line-weighted score, with location."""
    sellers = min_rows(seller_line_metrics(mp), "total_orders", min_orders)
    worst = top(sellers, n, F.asc_nulls_first("avg_review_score"),
                F.desc("total_item_revenue"), F.asc("seller_id"))
    located = worst.join(_seller_location(mp), "seller_id", "left")
    return located.select("seller_id", "seller_city", "seller_state", "item_rows",
                          "total_orders", "total_item_revenue", "avg_review_score").orderBy(
        F.asc_nulls_first("avg_review_score"), F.desc("total_item_revenue"), F.asc("seller_id"))


def seller_order_base(mp) -> DataFrame:
    """One row per (seller, delivered dated order): the order's lateness and
    score and the seller's exact line revenue in it."""
    pairs = mp.unique_lines.groupBy("seller_id", "order_id").agg(
        money_sum(_line_revenue()).alias("order_seller_revenue"))
    orders = delivered_dated(mp.master).select("order_id", "is_late", "avg_review_score")
    return pairs.join(orders, "order_id")


def seller_delivery_metrics(mp, min_orders: int = 50) -> DataFrame:
    """Per seller with enough delivered orders: late rate, revenue and score, located."""
    per_seller = seller_order_base(mp).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(is_late()).alias("late_orders"),
        pct2(count_where(is_late()), F.count(F.lit(1))).alias("late_order_rate"),
        money_sum("order_seller_revenue").alias("total_item_revenue"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))
    return min_rows(per_seller, "delivered_orders", min_orders)


def _located(mp, df: DataFrame) -> DataFrame:
    return df.join(_seller_location(mp), "seller_id", "left").select(
        "seller_id", "seller_city", "seller_state", "delivered_orders", "late_orders",
        "late_order_rate", "total_item_revenue", "avg_review_score")


def seller_late_rates(mp, min_orders: int = 50, n: int = 15) -> DataFrame:
    """Sellers with the highest late-delivery rate."""
    worst = top(seller_delivery_metrics(mp, min_orders), n, F.desc("late_order_rate"),
                F.desc("late_orders"), F.asc("seller_id"))
    return _located(mp, worst).orderBy(F.desc("late_order_rate"), F.desc("late_orders"),
                                       F.asc("seller_id"))


def seller_risk_table(mp, min_orders: int = 50, max_score: float = 3.8,
                      min_late_rate: float = 15.0, n: int = 15) -> DataFrame:
    """Highest-revenue risky sellers: score under ``max_score`` or late rate
    of at least ``min_late_rate`` percent (on the rounded figures)."""
    risky = seller_delivery_metrics(mp, min_orders).filter(
        (F.col("avg_review_score") < max_score) | (F.col("late_order_rate") >= min_late_rate))
    best = top(risky, n, F.desc("total_item_revenue"), F.asc("seller_id"))
    return _located(mp, best).orderBy(F.desc("total_item_revenue"), F.asc("seller_id"))


def top_risky_sellers(mp, n: int = 5) -> DataFrame:
    """The highest-revenue sellers of the risk table, for scatter labels."""
    return top(seller_risk_table(mp), n, F.desc("total_item_revenue"), F.asc("seller_id"))


def state_route_late_rates(mp, min_orders: int = 100) -> DataFrame:
    """Late-delivery rate per route (seller state, customer state) with at
    least ``min_orders`` delivered dated orders, worst first.

    An order counts once on each route it ships over: its lines are reduced
    to distinct (order, seller state) pairs, so two sellers of one state count
    once and sellers of two states put the order on both routes.  Routes with
    an unknown state on either end are left out.  The few routes are summed
    per task before the shuffle, so a state holding most orders costs no more
    than any other."""
    states = _seller_location(mp).select("seller_id", "seller_state")
    origins = (mp.unique_lines.select("order_id", "seller_id")
               .join(states, "seller_id")
               .filter(F.col("seller_state").isNotNull())
               .select("order_id", "seller_state").distinct())
    orders = delivered_dated(mp.master).filter(F.col("customer_state").isNotNull()).select(
        "order_id", "customer_state", "is_late", "avg_review_score")
    routes = origins.join(orders, "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(is_late()).alias("late_orders"),
        pct2(count_where(is_late()), F.count(F.lit(1))).alias("late_order_rate"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))
    return min_rows(routes, "delivered_orders", min_orders).orderBy(
        F.desc("late_order_rate"), F.desc("delivered_orders"), F.asc("seller_state"),
        F.asc("customer_state"))


def seller_late_causes(mp) -> DataFrame:
    """Whether each seller's late deliveries began with a late handover to the carrier or
    arose on the way.

    The handover is late when the carrier got the order after the latest deadline of the
    seller's lines in it, and unknown without a carrier date.  Late orders with an unknown
    handover have neither cause."""
    pairs = mp.order_lines.groupBy("seller_id", "order_id").agg(F.max("shipping_limit_date").alias("deadline"))
    orders = delivered_dated(mp.master).select("order_id", "order_delivered_carrier_date", "is_late", "avg_review_score")
    handed_late = F.col("order_delivered_carrier_date") > F.col("deadline")
    return pairs.join(orders, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("delivered_orders"), count_where(handed_late).alias("late_handovers"),
        pct2(count_where(handed_late), F.count(handed_late)).alias("late_handover_rate"),
        count_where(is_late()).alias("late_orders"),
        count_where(is_late() & handed_late).alias("late_after_late_handover"),
        count_where(is_late() & ~handed_late).alias("late_in_transit"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))


def _causes_sql() -> str:
    from emporium.functions.sqltext import mean_2dp, pct2 as pct
    from emporium.operators.master import ORDERS_MASTER_CTE
    return f"""{ORDERS_MASTER_CTE},
l AS (SELECT seller_id, order_id, max(shipping_limit_date) AS deadline FROM order_lines GROUP BY 1, 2),
b AS (SELECT seller_id, is_late, avg_review_score, order_delivered_carrier_date > deadline AS h
      FROM l JOIN orders_master USING (order_id)
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (h) AS late_handovers,
       {pct('count(*) FILTER (h)', 'count(h)')} AS late_handover_rate, count(*) FILTER (is_late = 1) AS late_orders,
       count(*) FILTER (is_late = 1 AND h) AS late_after_late_handover,
       count(*) FILTER (is_late = 1 AND NOT h) AS late_in_transit, {mean_2dp('avg_review_score')} AS avg_review_score
FROM b GROUP BY 1"""


SELLER_LATE_CAUSES_SQL = _causes_sql()


def seller_category_metrics(mp, min_orders: int = 50) -> DataFrame:
    """Per seller and clean category with enough orders."""
    groups = mp.line_facts.groupBy("seller_id", F.col("category_name_clean").alias("product_category")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.countDistinct("order_id").alias("total_orders"),
        money_sum(_line_revenue()).alias("total_item_revenue"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))
    return min_rows(groups, "total_orders", min_orders)


def _top_pairs(mp, min_orders: int, n: int, *order) -> DataFrame:
    """The first pairs in ``order``.  Only these few are joined with the sellers' places."""
    order = *order, F.asc("seller_id"), F.asc("product_category")
    located = top(seller_category_metrics(mp, min_orders), n, *order).join(_seller_location(mp), "seller_id", "left")
    return located.select("seller_id", "seller_city", "seller_state", "product_category", "item_rows", "total_orders",
                          "total_item_revenue", "avg_review_score").orderBy(*order)


def seller_category_revenue(mp, min_orders: int = 50, n: int = 20) -> DataFrame:
    """Seller-category pairs with the highest item revenue."""
    return _top_pairs(mp, min_orders, n, F.desc("total_item_revenue"))


def seller_category_low_scores(mp, min_orders: int = 50, n: int = 20) -> DataFrame:
    """Seller-category pairs with the lowest line-weighted score."""
    return _top_pairs(mp, min_orders, n, F.asc_nulls_first("avg_review_score"), F.desc("total_item_revenue"))


def marketplace_kpis(mp) -> DataFrame:
    """Active sellers, products sold, categories, orders with items, item sums
    and the line-weighted mean score."""
    return mp.line_facts.agg(
        F.countDistinct("seller_id").alias("active_sellers"),
        F.countDistinct("product_id").alias("products_sold"),
        F.countDistinct("category_name_clean").alias("product_categories"),
        F.countDistinct("order_id").alias("orders_with_items"),
        money_sum("price").alias("total_item_price"),
        money_sum("freight_value").alias("total_freight_value"),
        money_sum(_line_revenue()).alias("total_item_revenue"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))
