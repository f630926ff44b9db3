"""Filters and aggregate sets shared by several analyses of the master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_hundredths, pct2

DELIVERED = "delivered"
CANCELED = "canceled"
LATE = "Late"
ON_TIME = "On Time"


def delivered_dated(master: DataFrame) -> DataFrame:
    """Orders with status exactly 'delivered' and a customer delivery date."""
    return master.filter((F.col("order_status") == DELIVERED)
                         & F.col("order_delivered_customer_date").isNotNull())


def reviewed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("avg_review_score").isNotNull())


def paid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("total_payment_value").isNotNull())


def count_where(cond: Column) -> Column:
    """Rows meeting ``cond`` (0 over no rows)."""
    return F.count(F.when(cond, F.lit(1)))


def is_late() -> Column:
    return F.col("is_late") == 1


def is_on_time() -> Column:
    return F.col("is_late") == 0


def delivery_status() -> Column:
    """'Late' or 'On Time' for delivered, dated orders."""
    return F.when(is_late(), F.lit(LATE)).when(is_on_time(), F.lit(ON_TIME))


def late_metrics(rows_name: str = "delivered_orders") -> list[Column]:
    """Row count, late count, late rate and mean review score of a group."""
    return [
        F.count(F.lit(1)).alias(rows_name),
        count_where(is_late()).alias("late_orders"),
        pct2(count_where(is_late()), F.count(F.lit(1))).alias("late_order_rate"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"),
    ]


def share_of_total(count_col: str, partition: list[str] | None = None) -> Column:
    """Percentage of ``count_col`` within its partition of an already grouped
    result (the window runs over the few grouped rows, not over raw rows)."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return pct2(F.col(count_col), F.sum(count_col).over(w))


def top(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (a top-k, not a global sort)."""
    return df.orderBy(*order).limit(n)


def min_rows(df: DataFrame, column: str, minimum: int) -> DataFrame:
    return df.filter(F.col(column) >= minimum)
