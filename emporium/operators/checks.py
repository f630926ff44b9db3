"""Post-build checks of the clean summaries and the master: rows, distinct
keys, a control total and (for scores) the mean score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_hundredths, money_sum
from emporium.operators.common import count_where


def _check(df: DataFrame, view: str, key: str, control, score: bool) -> DataFrame:
    mean = mean2_hundredths("avg_review_score") if score else F.lit(None).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(key).alias("distinct_keys"),
        control.cast("decimal(18,2)").alias("control_total"),
        mean.alias("mean_score")).select(F.lit(view).alias("view_name"), "*")


def clean_view_checks(mp) -> DataFrame:
    """One check row per clean summary and for the master."""
    checks = [
        _check(mp.review_summary, "clean_order_reviews", "order_id", F.lit(None), True),
        _check(mp.payment_summary, "clean_order_payments", "order_id",
               money_sum("total_payment_value"), False),
        _check(mp.product_categories, "clean_product_categories", "product_id",
               count_where(F.col("category_name_clean").isNull()), False),
        _check(mp.item_summary, "clean_order_items", "order_id", money_sum("total_item_price"),
               False),
        _check(mp.master, "orders_master", "order_id", money_sum("total_payment_value"), True),
    ]
    return reduce(DataFrame.unionByName, checks)
