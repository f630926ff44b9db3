"""Revenue analysis: payment value by status, month, state, review group and
delivery outcome, and item revenue by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_hundredths, mean2_money, money_sum
from emporium.operators.common import (DELIVERED, delivered_dated, delivery_status,
                                       min_rows, paid, top)


def _order_value_aggs(rows_name: str = "total_orders", total_name: str = "total_payment_value"):
    return [F.count(F.lit(1)).alias(rows_name),
            money_sum("total_payment_value").alias(total_name),
            mean2_money("total_payment_value").alias("avg_order_value")]


def revenue_overview(mp) -> DataFrame:
    """Orders, paid orders and total, mean, minimum and maximum order payment."""
    return mp.master.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("total_payment_value").alias("paid_orders"),
        money_sum("total_payment_value").alias("total_revenue"),
        mean2_money("total_payment_value").alias("avg_order_value"),
        F.min("total_payment_value").alias("min_order_value"),
        F.max("total_payment_value").alias("max_order_value"))


def revenue_by_status(mp) -> DataFrame:
    """Orders, paid orders and payment value per order status."""
    return mp.master.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("total_payment_value").alias("paid_orders"),
        money_sum("total_payment_value").alias("total_revenue"),
        mean2_money("total_payment_value").alias("avg_order_value"))


def delivered_paid_revenue(mp) -> DataFrame:
    """Payment value of delivered, paid orders (delivery date not required)."""
    rows = paid(mp.master).filter(F.col("order_status") == DELIVERED)
    return rows.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        money_sum("total_payment_value").alias("delivered_payment_value"),
        mean2_money("total_payment_value").alias("avg_delivered_order_value"),
        F.min("total_payment_value").alias("min_delivered_order_value"),
        F.max("total_payment_value").alias("max_delivered_order_value"))


def _paid_months(mp) -> DataFrame:
    return paid(mp.master).groupBy("purchase_year", "purchase_month").agg(*_order_value_aggs())


def monthly_revenue(mp, min_orders: int = 100) -> DataFrame:
    """Payment value per purchase month with enough paid orders."""
    months = min_rows(_paid_months(mp), "total_orders", min_orders)
    return months.select("purchase_year", "purchase_month", "total_orders",
                         F.col("total_orders").alias("paid_orders"),
                         "total_payment_value", "avg_order_value")


def top_revenue_months(mp, min_orders: int = 100, n: int = 10) -> DataFrame:
    """Purchase months with the highest payment value."""
    months = min_rows(_paid_months(mp), "total_orders", min_orders)
    return top(months, n, F.desc("total_payment_value"), F.asc("purchase_year"),
               F.asc("purchase_month"))


def _paid_by(mp, key: str) -> DataFrame:
    return paid(mp.master).groupBy(key).agg(
        *_order_value_aggs(),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))


def revenue_by_state(mp) -> DataFrame:
    """Payment value and mean score per customer state (null state is a group), paid orders."""
    return _paid_by(mp, "customer_state")


def state_order_value_paid(mp, min_orders: int = 100) -> DataFrame:
    """States with enough paid orders, by average order value."""
    states = revenue_by_state(mp).filter(F.col("customer_state").isNotNull())
    return min_rows(states, "total_orders", min_orders).orderBy(
        F.desc("avg_order_value"), F.asc("customer_state"))


def revenue_by_review_group(mp) -> DataFrame:
    """Payment value and score per review group, paid orders."""
    return _paid_by(mp, "review_group")


def revenue_by_delivery_outcome(mp) -> DataFrame:
    """Payment value of delivered, dated, paid orders: late versus on time."""
    rows = paid(delivered_dated(mp.master))
    return rows.groupBy(delivery_status().alias("delivery_status")).agg(
        *_order_value_aggs(), mean2_hundredths("avg_review_score").alias("avg_review_score"))


def revenue_kpis(mp) -> DataFrame:
    """Final revenue KPI row, including delivered-only figures."""
    delivered_value = F.when(F.col("order_status") == DELIVERED, F.col("total_payment_value"))
    return mp.master.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("total_payment_value").alias("paid_orders"),
        money_sum("total_payment_value").alias("total_payment_value"),
        mean2_money("total_payment_value").alias("avg_order_value"),
        F.coalesce(money_sum(delivered_value), F.lit(0).cast("decimal(18,2)"))
        .alias("delivered_payment_value"),
        mean2_money(delivered_value).alias("avg_delivered_order_value"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))


def payment_type_distribution(mp) -> DataFrame:
    """Payment rows, distinct orders, total and mean value per payment type."""
    return mp.payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("order_id").alias("unique_orders"),
        money_sum("payment_value").alias("total_payment_value"),
        mean2_money("payment_value").alias("avg_payment_value"))


# -- product categories (order lines, line-weighted scores) ----------------

def category_metrics(mp, with_totals: bool = False) -> DataFrame:
    """Per clean category (null is a group): lines, distinct orders, item
    revenue, mean price and line-weighted mean review score."""
    revenue = F.col("price") + F.col("freight_value")
    aggs = [F.count(F.lit(1)).alias("item_rows"),
            F.countDistinct("order_id").alias("total_orders"),
            money_sum(revenue).alias("total_item_revenue"),
            mean2_money("price").alias("avg_item_price"),
            mean2_hundredths("avg_review_score").alias("avg_review_score")]
    if with_totals:
        aggs += [money_sum("price").alias("total_item_price"),
                 money_sum("freight_value").alias("total_freight_value")]
    return (mp.line_facts.groupBy(F.col("category_name_clean").alias("product_category"))
            .agg(*aggs))


def category_performance(mp, min_orders: int = 100) -> DataFrame:
    """Every category with enough orders (no row limit)."""
    return min_rows(category_metrics(mp), "total_orders", min_orders)


def top_categories_by_revenue(mp, n: int = 15) -> DataFrame:
    """Categories with the highest item revenue, with price, freight and score."""
    return top(category_metrics(mp, with_totals=True), n, F.desc("total_item_revenue"),
               F.asc_nulls_last("product_category"))


def lowest_scored_categories(mp, min_orders: int = 100, n: int = 15) -> DataFrame:
    """Categories with enough orders and the lowest line-weighted score."""
    return top(category_performance(mp, min_orders), n, F.asc_nulls_first("avg_review_score"),
               F.desc("total_item_revenue"), F.asc("product_category"))


def highest_scored_categories(mp, min_orders: int = 100, n: int = 15) -> DataFrame:
    """Categories with enough orders and the highest line-weighted score."""
    return top(category_performance(mp, min_orders), n, F.desc_nulls_last("avg_review_score"),
               F.desc("total_item_revenue"), F.asc("product_category"))
