"""Chart datasets of the exploratory analysis (the drawing itself is left to
the BI tool): trend in millions, top categories, category revenue against
score, and the state late-rate ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.common import min_rows, top
from emporium.operators.dashboard import monthly_revenue_trend
from emporium.operators.revenue import category_performance

# Categories labelled on the revenue-versus-score chart (English labels).
FOCUS_CATEGORIES = ("health_beauty", "watches_gifts", "bed_bath_table", "sports_leisure",
                    "computers_accessories", "office_furniture")


def millions(money) -> F.Column:
    """A money amount in millions, as double (exact decimal division first)."""
    c = F.col(money) if isinstance(money, str) else money
    return (c / F.lit(1_000_000)).cast("double")


def monthly_value_millions(mp, min_orders: int = 100) -> DataFrame:
    """Monthly trend rows with a month date and payment value in millions."""
    trend = monthly_revenue_trend(mp, min_orders)
    return trend.select(
        F.to_date(F.concat("year_month", F.lit("-01"))).alias("month_start"), "year_month",
        "total_orders", millions("total_payment_value").alias("payment_value_millions"),
        "avg_review_score").orderBy("month_start")


def top_categories_millions(mp, min_orders: int = 100, n: int = 10) -> DataFrame:
    """Categories with the highest item revenue, in millions."""
    best = top(category_performance(mp, min_orders), n, F.desc("total_item_revenue"),
               F.asc_nulls_last("product_category"))
    return best.select("product_category", "total_orders",
                       millions("total_item_revenue").alias("revenue_millions"),
                       "avg_review_score")


def category_revenue_vs_score(mp, min_orders: int = 500,
                              focus: tuple[str, ...] = FOCUS_CATEGORIES) -> DataFrame:
    """Large categories' revenue, score and size, flagging the focus categories."""
    big = min_rows(category_performance(mp), "total_orders", min_orders)
    return big.withColumn("is_focus", F.coalesce(F.col("product_category").isin(*focus),
                                                 F.lit(False)))
