"""Dashboard datasets: headline and delivery cards, trends and distributions.

These are the ten datasets the BI dashboard reads, plus its KPI cards.  Each
is a small aggregate of the order master (or of the order lines for
categories and sellers), so the heavy work is the master build, shared by all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_hundredths, mean2_money, money_sum, pct2
from emporium.operators.common import (CANCELED, DELIVERED, count_where, delivered_dated,
                                       is_late, is_on_time, late_metrics, min_rows, paid,
                                       share_of_total, top)


def _headline(master: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count("total_payment_value").alias("paid_orders"),
        money_sum("total_payment_value").alias("total_payment_value"),
        mean2_money("total_payment_value").alias("avg_order_value"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"),
        count_where(F.col("order_status") == DELIVERED).alias("delivered_orders"),
        count_where(F.col("order_status") == CANCELED).alias("canceled_orders"),
    ]


def dashboard_headline_kpis(mp) -> DataFrame:
    """Seven headline KPI cards over all orders."""
    return mp.master.agg(*_headline(mp.master))


def executive_summary(mp) -> DataFrame:
    """Headline KPIs plus a late rate: late orders of any status over
    delivered orders with a delivery date (the mismatch is intended)."""
    m = mp.master
    dated_delivered = count_where((F.col("order_status") == DELIVERED)
                                  & F.col("order_delivered_customer_date").isNotNull())
    return m.agg(*_headline(m),
                 pct2(count_where(is_late()), dated_delivered).alias("late_order_rate"))


def dashboard_delivery_kpis(mp) -> DataFrame:
    """Eight delivery KPI cards over delivered orders with a delivery date."""
    rows = delivered_dated(mp.master)
    return rows.agg(
        F.count(F.lit(1)).alias("delivered_orders_with_valid_dates"),
        count_where(is_late()).alias("late_orders"),
        count_where(is_on_time()).alias("on_time_orders"),
        pct2(count_where(is_late()), F.count(F.lit(1))).alias("late_order_rate"),
        mean2_hundredths("delivery_days").alias("avg_delivery_days"),
        mean2_hundredths("delay_days").alias("avg_delay_days"),
        mean2_hundredths(F.when(is_late(), F.col("avg_review_score")))
        .alias("avg_late_order_review_score"),
        mean2_hundredths(F.when(is_on_time(), F.col("avg_review_score")))
        .alias("avg_on_time_order_review_score"))


def monthly_revenue_trend(mp, min_orders: int = 100) -> DataFrame:
    """Paid orders, payment value, order value and score per purchase month."""
    months = paid(mp.master).groupBy("purchase_year", "purchase_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_payment_value").alias("total_payment_value"),
        mean2_money("total_payment_value").alias("avg_order_value"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))
    return (min_rows(months, "total_orders", min_orders).select(
        "purchase_year", "purchase_month",
        F.concat_ws("-", "purchase_year", "purchase_month").alias("year_month"),
        "total_orders", "total_payment_value", "avg_order_value", "avg_review_score")
        .orderBy("year_month"))


def state_revenue_dashboard(mp, min_orders: int = 100) -> DataFrame:
    """Orders (unpaid included), payment value and score per customer state."""
    states = (mp.master.filter(F.col("customer_state").isNotNull())
              .groupBy("customer_state").agg(
                  F.count(F.lit(1)).alias("total_orders"),
                  money_sum("total_payment_value").alias("total_payment_value"),
                  mean2_money("total_payment_value").alias("avg_order_value"),
                  mean2_hundredths("avg_review_score").alias("avg_review_score")))
    return min_rows(states, "total_orders", min_orders)


def review_group_distribution(mp) -> DataFrame:
    """Orders and share of all orders per review group."""
    groups = mp.master.groupBy("review_group").agg(F.count(F.lit(1)).alias("total_orders"))
    return groups.select("review_group", "total_orders",
                         share_of_total("total_orders").alias("percentage_of_orders"))


def order_status_distribution(mp) -> DataFrame:
    """Orders and share of all orders per order status."""
    groups = mp.master.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    return groups.select("order_status", "total_orders",
                         share_of_total("total_orders").alias("percentage_of_orders"))


def _state_delivery(mp) -> DataFrame:
    return (delivered_dated(mp.master).filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state").agg(*late_metrics()))


def state_delivery_performance(mp, min_orders: int = 100) -> DataFrame:
    """Late metrics per customer state with enough delivered orders (no review filter)."""
    return min_rows(_state_delivery(mp), "delivered_orders", min_orders)


def top_states_by_late_rate(mp, min_orders: int = 100, n: int = 10) -> DataFrame:
    """States with the highest late rate, for the state chart."""
    return top(state_delivery_performance(mp, min_orders), n, F.desc("late_order_rate"),
               F.desc("late_orders"), F.asc("customer_state"))


def city_delivery_risk(mp, min_orders: int = 100, n: int = 15) -> DataFrame:
    """Cities with enough delivered orders and the most late orders (no review filter)."""
    cities = (delivered_dated(mp.master)
              .filter(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
              .groupBy("customer_state", "customer_city").agg(*late_metrics()))
    return top(min_rows(cities, "delivered_orders", min_orders), n, F.desc("late_orders"),
               F.asc("customer_state"), F.asc("customer_city"))
