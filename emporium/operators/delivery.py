"""Delivery performance: lateness, delay severity and their review scores.

All figures come from the order master restricted to delivered orders with a
delivery date; the *reviewed* variants further require a review score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_hundredths, pct2
from emporium.operators.common import (count_where, delivered_dated, delivery_status, is_late,
                                       is_on_time, late_metrics, min_rows, reviewed,
                                       share_of_total, top)

# Delay-severity buckets of the rounded delay in days: (sort order, label).
DELAY_BUCKETS = [
    (1, "More than 7 Days Early"),
    (2, "1 to 7 Days Early"),
    (3, "Delivered On Estimated Date"),
    (4, "1 to 3 Days Late"),
    (5, "4 to 7 Days Late"),
    (6, "More than 7 Days Late"),
]


def delay_bucket_order(d="delay_days"):
    """Sort order 1-6 of a rounded delay: d<-7, -7<=d<0, d=0, 0<d<=3, 3<d<=7, d>7."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.when(d < -7, 1).when(d < 0, 2).when(d == 0, 3)
            .when(d <= 3, 4).when(d <= 7, 5).when(d > 7, 6))


def delay_bucket_label(order_col):
    label = None
    for order, text in DELAY_BUCKETS:
        cond = order_col == order
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return label


def _dlv_rev(mp) -> DataFrame:
    return reviewed(delivered_dated(mp.master))


def delivery_overview(mp) -> DataFrame:
    """Delivered, dated orders: count, late, on time and late rate."""
    return delivered_dated(mp.master).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(is_late()).alias("late_orders"),
        count_where(is_on_time()).alias("on_time_orders"),
        pct2(count_where(is_late()), F.count(F.lit(1))).alias("late_order_rate"))


def late_vs_on_time_scores(mp) -> DataFrame:
    """Mean review score of late versus on-time delivered, reviewed orders."""
    return (_dlv_rev(mp).groupBy(delivery_status().alias("delivery_status"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 mean2_hundredths("avg_review_score").alias("avg_review_score")))


def review_group_by_delivery_status(mp) -> DataFrame:
    """Share of each review group within late and within on-time orders."""
    counts = (_dlv_rev(mp)
              .groupBy(delivery_status().alias("delivery_status"), "review_group")
              .agg(F.count(F.lit(1)).alias("total_orders")))
    return counts.select(
        "delivery_status", "review_group", "total_orders",
        share_of_total("total_orders", ["delivery_status"])
        .alias("percentage_within_delivery_status"))


def delay_stats_by_status(mp) -> DataFrame:
    """Mean, minimum and maximum delay days and mean score, late vs on time."""
    rows = _dlv_rev(mp).filter(F.col("delay_days").isNotNull())
    return (rows.groupBy(delivery_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        mean2_hundredths("delay_days").alias("avg_delay_days"),
        F.min("delay_days").alias("min_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        mean2_hundredths("avg_review_score").alias("avg_review_score")))


def _bucketed(mp) -> DataFrame:
    rows = _dlv_rev(mp).filter(F.col("delay_days").isNotNull())
    return (rows.groupBy(delay_bucket_order().alias("delay_sort_order")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))
        .withColumn("delay_bucket", delay_bucket_label(F.col("delay_sort_order"))))


def delay_bucket_scores(mp) -> DataFrame:
    """Orders and mean score in the six delay-severity buckets."""
    return _bucketed(mp).select("delay_bucket", "total_orders", "avg_review_score")


def delay_severity(mp) -> DataFrame:
    """Delay buckets with their sort order, for the dashboard chart."""
    return (_bucketed(mp).select("delay_sort_order", "delay_bucket", "total_orders",
                                 "avg_review_score").orderBy("delay_sort_order"))


def _by_state(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("customer_state").isNotNull())
            .groupBy("customer_state").agg(*late_metrics()))


def _by_city(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
            .groupBy("customer_state", "customer_city").agg(*late_metrics()))


def state_late_rates_reviewed(mp, min_orders: int = 100) -> DataFrame:
    """Late metrics per customer state, reviewed orders, states with enough orders."""
    return min_rows(_by_state(_dlv_rev(mp)), "delivered_orders", min_orders)


def top_states_by_late_orders(mp, n: int = 10) -> DataFrame:
    """States with the most late delivered, reviewed orders."""
    return top(_by_state(_dlv_rev(mp)), n, F.desc("late_orders"), F.asc("customer_state"))


def top_cities_by_late_orders(mp, min_orders: int = 100, n: int = 15) -> DataFrame:
    """Cities (with enough delivered, reviewed orders) with the most late orders."""
    cities = min_rows(_by_city(_dlv_rev(mp)), "delivered_orders", min_orders)
    return top(cities, n, F.desc("late_orders"), F.asc("customer_state"), F.asc("customer_city"))


def late_order_cities(mp, min_late: int = 50, n: int = 15) -> DataFrame:
    """Cities with the most late orders, with their score and mean delay."""
    rows = _dlv_rev(mp).filter(is_late() & F.col("customer_state").isNotNull()
                               & F.col("customer_city").isNotNull())
    cities = rows.groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("late_orders"),
        mean2_hundredths("avg_review_score").alias("avg_late_order_review_score"),
        mean2_hundredths("delay_days").alias("avg_delay_days"))
    return top(min_rows(cities, "late_orders", min_late), n, F.desc("late_orders"),
               F.asc("customer_state"), F.asc("customer_city"))


def monthly_late_trend(mp, min_orders: int = 100) -> DataFrame:
    """Late metrics per purchase month with enough delivered, reviewed orders."""
    months = _dlv_rev(mp).groupBy("purchase_year", "purchase_month").agg(*late_metrics())
    return min_rows(months, "delivered_orders", min_orders)


def worst_late_months(mp, min_orders: int = 100, n: int = 10) -> DataFrame:
    """Purchase months with the highest late rate."""
    return top(monthly_late_trend(mp, min_orders), n, F.desc("late_order_rate"),
               F.asc("purchase_year"), F.asc("purchase_month"))


def _delivery_kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(is_late()).alias("late_orders"),
        count_where(is_on_time()).alias("on_time_orders"),
        pct2(count_where(is_late()), F.count(F.lit(1))).alias("late_order_rate"),
        mean2_hundredths("delivery_days").alias("avg_delivery_days"),
        mean2_hundredths("delay_days").alias("avg_delay_days"),
        mean2_hundredths("avg_review_score").alias("overall_avg_review_score"),
        mean2_hundredths(F.when(is_late(), F.col("avg_review_score")))
        .alias("avg_late_order_review_score"),
        mean2_hundredths(F.when(is_on_time(), F.col("avg_review_score")))
        .alias("avg_on_time_order_review_score"))


def delivery_kpis_reviewed(mp) -> DataFrame:
    """Nine delivery KPIs over delivered, dated, reviewed orders."""
    return _delivery_kpis(_dlv_rev(mp))


def delivery_kpis_all(mp) -> DataFrame:
    """Nine delivery KPIs over delivered, dated orders, reviewed or not."""
    return _delivery_kpis(delivered_dated(mp.master))
