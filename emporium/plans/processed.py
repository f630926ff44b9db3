"""The processed datasets as files: the order master and what the dashboard shows.

They are written as CSV that loses nothing, and read back with the types declared here,
so later analyses can start from the files instead of the raw extracts."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.operators import dashboard, delivery, revenue, sellers
from emporium.operators.master import orders_master
from emporium.plans.runs import run_folder, stored_marketplace
from emporium.sources.raw import SchemaMismatch, schema_problems
from emporium.sources.textfiles import read_text_files, write_text_files

# Columns and types of each dataset.
DATASET_COLUMNS = {
    "orders_master": """
        order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,
        order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz,
        order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, customer_city string,
        customer_state string, purchase_year string, purchase_month string, delivery_days double,
        estimated_delivery_days double, delay_days double, is_late int, avg_review_score double, review_count bigint,
        review_group string, total_payment_value decimal(18,2), payment_row_count bigint, payment_type_count bigint,
        max_installments int, item_row_count bigint, unique_product_count bigint, unique_seller_count bigint,
        total_item_price decimal(18,2), total_freight_value decimal(18,2), total_order_item_value decimal(18,2),
        product_categories string""",
    "executive_summary": """
        total_orders bigint, paid_orders bigint, total_payment_value decimal(18,2), avg_order_value double,
        avg_review_score double, delivered_orders bigint, canceled_orders bigint, late_order_rate double""",
    "monthly_revenue_trend": """
        purchase_year string, purchase_month string, year_month string, total_orders bigint,
        total_payment_value decimal(18,2), avg_order_value double, avg_review_score double""",
    "category_performance": """
        product_category string, item_rows bigint, total_orders bigint, total_item_revenue decimal(18,2),
        avg_item_price double, avg_review_score double""",
    "delay_severity": "delay_sort_order int, delay_bucket string, total_orders bigint, avg_review_score double",
    "seller_risk_table": """
        seller_id string, seller_city string, seller_state string, delivered_orders bigint, late_orders bigint,
        late_order_rate double, total_item_revenue decimal(18,2), avg_review_score double""",
    "review_group_distribution": "review_group string, total_orders bigint, percentage_of_orders double",
    "order_status_distribution": "order_status string, total_orders bigint, percentage_of_orders double",
    "payment_type_distribution": """
        payment_type string, payment_rows bigint, unique_orders bigint, total_payment_value decimal(18,2),
        avg_payment_value double""",
    "state_delivery_performance": """
        customer_state string, delivered_orders bigint, late_orders bigint, late_order_rate double, avg_review_score double""",
    "city_delivery_risk": """
        customer_state string, customer_city string, delivered_orders bigint, late_orders bigint,
        late_order_rate double, avg_review_score double""",
}

DATASETS = {
    "orders_master": orders_master,
    "executive_summary": dashboard.executive_summary,
    "monthly_revenue_trend": dashboard.monthly_revenue_trend,
    "category_performance": revenue.category_performance,
    "delay_severity": delivery.delay_severity,
    "seller_risk_table": sellers.seller_risk_table,
    "review_group_distribution": dashboard.review_group_distribution,
    "order_status_distribution": dashboard.order_status_distribution,
    "payment_type_distribution": revenue.payment_type_distribution,
    "state_delivery_performance": dashboard.state_delivery_performance,
    "city_delivery_risk": dashboard.city_delivery_risk,
}


def write_datasets(spark: SparkSession, folder: str, out: str) -> None:
    """Write all datasets of the raw extracts in ``folder`` under ``out``, in place of
    earlier ones."""
    mp = stored_marketplace(spark, folder, out)
    for name, dataset in DATASETS.items():
        write_dataset(name, dataset(mp), out)


def write_dataset(name: str, df: DataFrame, out: str) -> None:
    """Write one dataset under ``out``, in place of an earlier one, if its columns are as declared."""
    problems = schema_problems(df.schema, StructType.fromDDL(DATASET_COLUMNS[name]))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    write_text_files(df if name == "orders_master" else df.coalesce(1), os.path.join(out, "processed", name))


def read_dataset(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A dataset that ``write_datasets`` wrote under ``out``, with its declared types."""
    return read_text_files(spark, os.path.join(out, "processed", name), StructType.fromDDL(DATASET_COLUMNS[name]))


def column_facts(df: DataFrame) -> DataFrame:
    """Type, rows, nulls and exact number of distinct values of each column, also
    of an empty table.

    Equal values are merged within each task first, so a value in most rows costs no
    more than any other."""
    values = df.select(F.explode(F.array(*[F.struct(
        F.lit(n).alias("n"), (F.col(name) + 0.0 if kind == "double" else F.col(name)).cast("string").alias("value"))  # -0.0 equals 0.0
        for n, (name, kind) in enumerate(df.dtypes)])).alias("v")).select("v.*")
    found = values.groupBy("n", "value").agg(F.count("*").alias("rows")).groupBy("n").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("nulls"),
        F.count("value").alias("distinct"))
    columns = df.sparkSession.createDataFrame([(n, *c) for n, c in enumerate(df.dtypes)], "n int, column_name string, data_type string")
    return columns.join(found, "n", "left").select("column_name", "data_type", *[
        F.coalesce(c, F.lit(0)).alias(name) for c, name in (("rows", "row_count"), ("nulls", "null_count"), ("distinct", "distinct_values"))])


def processed_data_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the master and the ten dashboard datasets, read them back, and describe
    each column as read."""
    out = out or run_folder(spark, "processed-data")
    write_datasets(spark, folder, out)
    facts = [column_facts(read_dataset(spark, out, name)).select(F.lit(name).alias("dataset"), "*") for name in DATASETS]
    return reduce(DataFrame.unionByName, facts)
