"""The order-level master: one row per order, 30 columns.

Plan shape: orders first meet customers on customer_id (a broadcast when the
measured customer side is small, a sort-merge join otherwise), then collapse
to one row per order_id.  The three child summaries are also grouped by
order_id, so the three left joins that follow reuse that hash partitioning
and add no further shuffle of the order side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.functions.exact import days2, seconds_between

MASTER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_city", "customer_state",
    "purchase_year", "purchase_month", "delivery_days", "estimated_delivery_days",
    "delay_days", "is_late", "avg_review_score", "review_count", "review_group",
    "total_payment_value", "payment_row_count", "payment_type_count", "max_installments",
    "item_row_count", "unique_product_count", "unique_seller_count", "total_item_price",
    "total_freight_value", "total_order_item_value", "product_categories",
]

# Review group labels, by rounded mean score.
LOW_REVIEW = "Low Review"
NEUTRAL_REVIEW = "Neutral Review"
HIGH_REVIEW = "High Review"
NO_REVIEW = "No Review"


def review_group(score="avg_review_score"):
    """'Low Review' for a mean of at most 2, 'Neutral Review' for exactly 3,
    'High Review' for everything else (so 2.5 is High), 'No Review' without one."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(NO_REVIEW))
            .when(s <= 2, F.lit(LOW_REVIEW))
            .when(s == 3, F.lit(NEUTRAL_REVIEW))
            .otherwise(F.lit(HIGH_REVIEW)))


def delivery_timing(df: DataFrame) -> DataFrame:
    """Add calendar and delivery-timing columns to rows carrying the five
    order timestamps.  Spans are days rounded to 2 decimals; ``is_late``
    compares full timestamps, so an order minutes late has is_late 1 and
    delay_days 0.0."""
    pur = F.col("order_purchase_timestamp")
    dlv = F.col("order_delivered_customer_date")
    est = F.col("order_estimated_delivery_date")
    return df.select(
        "*",
        F.date_format(pur, "yyyy").alias("purchase_year"),
        F.date_format(pur, "MM").alias("purchase_month"),
        days2(seconds_between(pur, dlv)).alias("delivery_days"),
        days2(seconds_between(pur, est)).alias("estimated_delivery_days"),
        days2(seconds_between(est, dlv)).alias("delay_days"),
        F.when(dlv.isNull(), F.lit(None).cast("int"))
        .when(dlv > est, F.lit(1)).otherwise(F.lit(0)).alias("is_late"))


def assemble_master(orders: DataFrame, customers: DataFrame, review_summary: DataFrame,
                    payment_summary: DataFrame, item_summary: DataFrame) -> DataFrame:
    """Join orders with customer location and the three per-order summaries."""
    located = orders.join(
        customers.select("customer_id", "customer_city", "customer_state"),
        "customer_id", "left")
    # Rows equal in order_id are copies of one order: keep one of each.
    one_per_order = located.dropDuplicates(["order_id"])
    joined = (one_per_order
              .join(review_summary.drop("first_review_date", "last_review_answer_date"),
                    "order_id", "left")
              .join(payment_summary, "order_id", "left")
              .join(item_summary, "order_id", "left"))
    timed = delivery_timing(joined).withColumn("review_group", review_group())
    return timed.select(*MASTER_COLUMNS)


def build_orders_master(mp) -> DataFrame:
    """The master of a :class:`~emporium.Marketplace`."""
    return assemble_master(mp.orders, mp.customers, mp.review_summary,
                           mp.payment_summary, mp.item_summary)


def orders_master(mp) -> DataFrame:
    """Order-level master table (30 columns, one row per order)."""
    return mp.master


def write_master(master: DataFrame, path: str) -> None:
    """Store the master as Parquet partitioned by purchase year and month,
    replacing earlier content.

    A range repartition on (year, month, order_id) gives each task one
    contiguous slice, so a busy month is split over many tasks (no task holds
    a whole month) and each task writes one or two files."""
    (master.repartitionByRange("purchase_year", "purchase_month", "order_id")
     .write.mode("overwrite").partitionBy("purchase_year", "purchase_month")
     .parquet(path))


def read_master(spark, path: str) -> DataFrame:
    """Read a stored master back with the columns and types of the build.

    Purchase year and month are folder names, which Spark would take for numbers
    and strip of leading zeros; they are declared as the strings they were."""
    stored = spark.read.parquet(path).schema
    declared = StructType([StructField(f.name, StringType()) if f.name in ("purchase_year", "purchase_month") else f
                           for f in stored])
    return spark.read.schema(declared).parquet(path).select(*MASTER_COLUMNS)


def _orders_master_sql() -> str:
    from emporium.functions.sqltext import mean_int, r2

    def days(a, b):
        return r2(f"date_diff('second', {a}, {b})", "86400")

    return f"""
WITH rv AS (
  SELECT order_id, {mean_int('review_score')} AS avg_review_score, count(*) AS review_count,
         min(review_creation_date) AS first_review_date,
         max(review_answer_timestamp) AS last_review_answer_date
  FROM order_reviews GROUP BY order_id),
pm AS (
  SELECT order_id, sum(payment_value)::DECIMAL(18,2) AS total_payment_value,
         count(*) AS payment_row_count, count(DISTINCT payment_type) AS payment_type_count,
         max(payment_installments) AS max_installments
  FROM order_payments GROUP BY order_id),
pc AS (
  SELECT p.product_id,
         CASE WHEN p.product_category_name IS NULL THEN 'Unknown Category'
              WHEN p.product_category_name = 'pc_gamer' THEN 'PC Gamer'
              WHEN p.product_category_name = 'portateis_cozinha_e_preparadores_de_alimentos'
                   THEN 'Portable Kitchen & Food Prep'
              ELSE t.product_category_name_english END AS category_name_clean,
         p.product_category_name AS original_category_name,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM products p LEFT JOIN category_names t
    ON p.product_category_name = t.product_category_name),
ol AS (SELECT DISTINCT * FROM order_lines),
it AS (
  SELECT ol.order_id, count(*) AS item_row_count,
         count(DISTINCT ol.product_id) AS unique_product_count,
         count(DISTINCT ol.seller_id) AS unique_seller_count,
         sum(ol.price)::DECIMAL(18,2) AS total_item_price,
         sum(ol.freight_value)::DECIMAL(18,2) AS total_freight_value,
         (sum(ol.price) + sum(ol.freight_value))::DECIMAL(18,2) AS total_order_item_value,
         string_agg(DISTINCT pc.category_name_clean, ',' ORDER BY pc.category_name_clean)
           AS product_categories
  FROM ol LEFT JOIN pc ON ol.product_id = pc.product_id GROUP BY ol.order_id),
o AS (SELECT DISTINCT * FROM shop_orders),
orders_master AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, c.customer_city, c.customer_state,
         strftime(o.order_purchase_timestamp, '%Y') AS purchase_year,
         strftime(o.order_purchase_timestamp, '%m') AS purchase_month,
         {days('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_days,
         {days('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')}
           AS estimated_delivery_days,
         {days('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS delay_days,
         CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
              WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1
              ELSE 0 END::INTEGER AS is_late,
         rv.avg_review_score, rv.review_count,
         CASE WHEN rv.avg_review_score IS NULL THEN 'No Review'
              WHEN rv.avg_review_score <= 2 THEN 'Low Review'
              WHEN rv.avg_review_score = 3 THEN 'Neutral Review'
              ELSE 'High Review' END AS review_group,
         pm.total_payment_value, pm.payment_row_count, pm.payment_type_count, pm.max_installments,
         it.item_row_count, it.unique_product_count, it.unique_seller_count, it.total_item_price,
         it.total_freight_value, it.total_order_item_value, it.product_categories
  FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN rv ON o.order_id = rv.order_id
  LEFT JOIN pm ON o.order_id = pm.order_id
  LEFT JOIN it ON o.order_id = it.order_id)"""


# Plain-SQL statement of the master and its inputs, as named CTEs
# (rv, pm, pc, it, orders_master) that other reference statements extend.
ORDERS_MASTER_CTE = _orders_master_sql()
ORDERS_MASTER_SQL = ORDERS_MASTER_CTE + "\nSELECT * FROM orders_master"
