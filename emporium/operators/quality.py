"""Data-quality checks over the raw extracts.

Raw rows count as stored (exact repeats included) unless a check says
otherwise; no raw row is ever deleted.  Anti-joins are written as
``left_anti`` so Spark plans them as anti joins, not as outer joins plus a
null filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_money, money_sum
from emporium.operators.common import DELIVERED, count_where, top
from emporium.sources.schemas import RAW_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(spark_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and stored row count.

    Each count is a separate global aggregate (a per-task count, then a
    single-row sum), unioned into one result."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in spark_tables.items()])


def dq_table_row_counts(mp) -> DataFrame:
    """Row count of each of the nine raw tables."""
    return table_row_counts({name: mp[name] for name in RAW_TABLES})


def dq_orders_by_status(mp) -> DataFrame:
    """Order rows per status, largest first."""
    return (mp.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.desc("total_orders"), F.asc("order_status")))


def dq_missing_delivery_dates(mp) -> DataFrame:
    """Order rows without a customer delivery date."""
    return mp.orders.agg(count_where(F.col("order_delivered_customer_date").isNull())
                         .alias("missing_delivery_dates"))


def dq_reviews_by_score(mp) -> DataFrame:
    """Review rows per score."""
    return (mp.reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("total_reviews"))
            .orderBy("review_score"))


def dq_payments_by_type(mp) -> DataFrame:
    """Payment rows per payment type, largest first."""
    return (mp.payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("total_payments"))
            .orderBy(F.desc("total_payments"), F.asc("payment_type")))


ORDER_DATES = {
    "missing_purchase": "order_purchase_timestamp",
    "missing_approved": "order_approved_at",
    "missing_carrier": "order_delivered_carrier_date",
    "missing_delivered": "order_delivered_customer_date",
    "missing_estimated": "order_estimated_delivery_date",
}


def dq_order_date_nulls(mp) -> DataFrame:
    """Null counts of the five order timestamps, in one pass."""
    return mp.orders.agg(*[count_where(F.col(c).isNull()).alias(name)
                           for name, c in ORDER_DATES.items()])


def dq_missing_delivery_by_status(mp) -> DataFrame:
    """Per status: order rows and rows without a customer delivery date."""
    return mp.orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(F.col("order_delivered_customer_date").isNull()).alias("missing_delivery_date"))


def dq_delivered_without_date(mp) -> DataFrame:
    """Delivered order rows that lack a customer delivery date, as stored."""
    return (mp.orders.filter((F.col("order_status") == DELIVERED)
                             & F.col("order_delivered_customer_date").isNull())
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at", "order_delivered_carrier_date",
                    "order_estimated_delivery_date"))


def _key_check(df: DataFrame, table: str, label: str, *keys: str) -> DataFrame:
    """Rows, distinct non-null keys and surplus rows of one table.

    The distinct count runs as a two-level aggregate (keys first), so a key
    repeated many times is collapsed inside each task before the shuffle."""
    if len(keys) == 1:
        distinct = F.countDistinct(keys[0])
    else:
        distinct = F.countDistinct(*keys)
    return (df.agg(F.count(F.lit(1)).alias("total_rows"), distinct.alias("unique_keys"))
            .select(F.lit(table).alias("table_name"), F.lit(label).alias("key_columns"),
                    "total_rows", "unique_keys",
                    (F.col("total_rows") - F.col("unique_keys")).alias("duplicate_rows")))


def dq_duplicate_keys(mp) -> DataFrame:
    """Repeated keys in each keyed raw table."""
    return _union([
        _key_check(mp.orders, "shop_orders", "order_id", "order_id"),
        _key_check(mp.customers, "shop_customers", "customer_id", "customer_id"),
        _key_check(mp.products, "products", "product_id", "product_id"),
        _key_check(mp.sellers, "sellers", "seller_id", "seller_id"),
        _key_check(mp.reviews, "order_reviews", "order_id", "order_id"),
        _key_check(mp.reviews, "order_reviews", "review_id", "review_id"),
        _key_check(mp.payments, "order_payments", "order_id", "order_id"),
        _key_check(mp.order_lines, "order_lines", "order_id+order_item_id",
                   "order_id", "order_item_id"),
    ])


def _reviews_per_order(mp) -> DataFrame:
    return mp.reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("review_count"))


def dq_multi_review_summary(mp) -> DataFrame:
    """Orders with several reviews, the extra rows they add and the most on one order."""
    multi = _reviews_per_order(mp).filter(F.col("review_count") > 1)
    return multi.agg(
        F.count(F.lit(1)).alias("orders_with_multiple_reviews"),
        F.coalesce(F.sum(F.col("review_count") - 1), F.lit(0)).cast("long")
        .alias("extra_review_rows"),
        F.max("review_count").alias("max_reviews_per_order"))


def dq_top_multi_review_orders(mp, n: int = 20) -> DataFrame:
    """Orders with the most review rows among those with more than one."""
    multi = _reviews_per_order(mp).filter(F.col("review_count") > 1)
    return top(multi, n, F.desc("review_count"), F.asc("order_id"))


def dq_orders_without_payment(mp) -> DataFrame:
    """Orders with no payment row, each listed once."""
    orders = mp.orders.select("order_id", "customer_id", "order_status").dropDuplicates(["order_id"])
    return orders.join(mp.payments.select("order_id"), "order_id", "left_anti")


def _payments_per_order(mp) -> DataFrame:
    return mp.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        money_sum("payment_value").alias("total_payment_value"))


def dq_payment_rows_histogram(mp) -> DataFrame:
    """How many orders have 1, 2, 3 ... payment rows."""
    return (_payments_per_order(mp).groupBy("payment_rows")
            .agg(F.count(F.lit(1)).alias("order_count")).orderBy("payment_rows"))


def _value_profile(column: str, prefix: str, count_name: str | None = None):
    c = F.col(column)
    aggs = [] if count_name is None else [F.count(F.lit(1)).alias(count_name)]
    return aggs + [
        count_where(c.isNull()).alias(f"missing_{prefix}"),
        count_where(c < 0).alias(f"negative_{prefix}"),
        count_where(c == 0).alias(f"zero_{prefix}"),
    ]


def dq_payment_value_profile(mp) -> DataFrame:
    """Rows, nulls, negatives, zeros, minimum, maximum and mean of payment values."""
    v = F.col("payment_value")
    return mp.payments.agg(
        *_value_profile("payment_value", "payment_value", "total_payment_rows"),
        F.min(v).cast("decimal(18,2)").alias("min_payment_value"),
        F.max(v).cast("decimal(18,2)").alias("max_payment_value"),
        mean2_money(v).alias("avg_payment_value"))


def dq_zero_payments(mp) -> DataFrame:
    """Payment rows of value zero with their order's status."""
    statuses = mp.orders.select("order_id", "order_status").dropDuplicates(["order_id"])
    zero = mp.payments.filter(F.col("payment_value") == 0)
    return zero.join(statuses, "order_id", "left").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        F.col("payment_value").cast("decimal(18,2)").alias("payment_value"), "order_status")


def busiest_payment_order(mp) -> DataFrame:
    """The order with the most payment rows (ties by smallest id), as one id row."""
    return dq_top_orders_by_payment_rows(mp, 1).select("order_id")


def dq_top_orders_by_payment_rows(mp, n: int = 10) -> DataFrame:
    """Orders with the most payment rows, with their total paid."""
    return top(_payments_per_order(mp), n, F.desc("payment_rows"), F.asc("order_id"))


def dq_order_payment_lookup(mp, order_id) -> DataFrame:
    """All payment rows of one given order, in sequence.

    ``order_id`` is a literal id (the filter is pushed down to the scan) or a
    one-column DataFrame of ids chosen by another query (a semi join)."""
    if isinstance(order_id, DataFrame):
        rows = mp.payments.join(order_id.select("order_id"), "order_id", "left_semi")
    else:
        rows = mp.payments.filter(F.col("order_id") == order_id)
    return (rows.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                    F.col("payment_value").cast("decimal(18,2)").alias("payment_value"))
            .orderBy("payment_sequential"))


def dq_price_freight_profile(mp) -> DataFrame:
    """Thirteen-figure profile of item price and freight, in one pass."""
    lines = mp.order_lines
    p, f = F.col("price"), F.col("freight_value")
    return lines.agg(
        F.count(F.lit(1)).alias("total_item_rows"),
        *_value_profile("price", "price"),
        *_value_profile("freight_value", "freight"),
        F.min(p).cast("decimal(18,2)").alias("min_price"),
        F.max(p).cast("decimal(18,2)").alias("max_price"),
        mean2_money(p).alias("avg_price"),
        F.min(f).cast("decimal(18,2)").alias("min_freight"),
        F.max(f).cast("decimal(18,2)").alias("max_freight"),
        mean2_money(f).alias("avg_freight"))


def dq_products_missing_category(mp) -> DataFrame:
    """Products and how many lack a category name."""
    return mp.products.agg(
        F.count(F.lit(1)).alias("total_products"),
        count_where(F.col("product_category_name").isNull()).alias("missing_category"))


def _untranslated_products(mp) -> DataFrame:
    names = F.broadcast(mp.category_names.select("product_category_name"))
    return (mp.products.filter(F.col("product_category_name").isNotNull())
            .join(names, "product_category_name", "left_anti"))


def dq_untranslated_category_count(mp) -> DataFrame:
    """Products whose category name has no translation row."""
    return _untranslated_products(mp).agg(F.count(F.lit(1)).alias("untranslated_products"))


def dq_untranslated_categories(mp) -> DataFrame:
    """Untranslated category names with their product counts."""
    return (_untranslated_products(mp).groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("product_count")))


def dq_untranslated_category_sales(mp) -> DataFrame:
    """Sales impact of each untranslated category: products, item rows, item price."""
    products = _untranslated_products(mp).select("product_id", "product_category_name")
    per_product = mp.order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("price").alias("price"))
    joined = products.join(per_product, "product_id", "left")
    return joined.groupBy("product_category_name").agg(
        F.countDistinct("product_id").alias("product_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("item_rows"),
        money_sum("price").alias("total_item_revenue"))


def _missing_category_products(mp) -> DataFrame:
    return mp.products.filter(F.col("product_category_name").isNull()).select("product_id")


def dq_missing_category_sales(mp) -> DataFrame:
    """Products without a category: their number, item rows and item price."""
    products = _missing_category_products(mp)
    per_product = mp.order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("price").alias("price"))
    joined = products.join(per_product, "product_id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("missing_category_products"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("item_rows"),
        money_sum("price").alias("revenue"))


def dq_missing_category_items_by_status(mp) -> DataFrame:
    """Item rows of category-less products by status of their order."""
    lines = mp.order_lines.join(_missing_category_products(mp), "product_id", "left_semi")
    statuses = mp.orders.select("order_id", "order_status").dropDuplicates(["order_id"])
    return (lines.join(statuses, "order_id").groupBy("order_status").agg(
        F.count(F.lit(1)).alias("item_count"), money_sum("price").alias("total_price")))


def _location(df: DataFrame, entity: str, city: str, state: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col(city).isNull()).alias("missing_city"),
        count_where(F.col(state).isNull()).alias("missing_state"),
        F.countDistinct(state).alias("unique_states")).select(
        F.lit(entity).alias("entity"), "total_rows", "missing_city", "missing_state",
        "unique_states")


def dq_location_completeness(mp) -> DataFrame:
    """Completeness of customer and seller location."""
    return _union([_location(mp.customers, "customers", "customer_city", "customer_state"),
                   _location(mp.sellers, "sellers", "seller_city", "seller_state")])
