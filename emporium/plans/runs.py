"""Whole batch runs: raw load, master build, all analyses and the exports.

A run builds the master once, writes it as a table partitioned by purchase
year and month, and points every analysis at the stored table, so the raw
joins run once per run instead of once per analysis.  Report results are
small and written as single headed CSV files per dataset.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import (checks, dashboard, delivery, exploration, profile, quality,
                                references, revenue, risk, sellers)
from emporium.operators.master import read_master, write_master
from emporium.session import ensure_checkpoint_dir
from emporium.sources.marketplace import Marketplace
from emporium.sources.raw import read_raw, write_csv
from emporium.sources.schemas import RAW_TABLES

# The ten datasets the dashboard reads: file name -> analysis.
DASHBOARD_DATASETS = {
    "dashboard_summary": dashboard.executive_summary,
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

# Every analysis of the stored master and raw tables run by a full run.
ANALYSES = {
    **{name: getattr(delivery, name) for name in (
        "delivery_overview", "late_vs_on_time_scores", "review_group_by_delivery_status",
        "delay_stats_by_status", "delay_bucket_scores", "state_late_rates_reviewed",
        "top_states_by_late_orders", "top_cities_by_late_orders", "late_order_cities",
        "monthly_late_trend", "worst_late_months", "delivery_kpis_reviewed",
        "delivery_kpis_all")},
    **{name: getattr(revenue, name) for name in (
        "revenue_overview", "revenue_by_status", "delivered_paid_revenue", "monthly_revenue",
        "top_revenue_months", "revenue_by_state", "state_order_value_paid",
        "revenue_by_review_group", "revenue_by_delivery_outcome", "top_categories_by_revenue",
        "lowest_scored_categories", "highest_scored_categories", "revenue_kpis")},
    **{name: getattr(sellers, name) for name in (
        "top_sellers_by_revenue", "lowest_scored_sellers", "seller_late_rates",
        "seller_category_revenue", "seller_category_low_scores", "marketplace_kpis",
        "top_risky_sellers", "state_route_late_rates")},
    **{name: getattr(dashboard, name) for name in (
        "dashboard_headline_kpis", "dashboard_delivery_kpis", "state_revenue_dashboard",
        "top_states_by_late_rate")},
    **{name: getattr(quality, name) for name in dir(quality) if name.startswith("dq_")
       and name != "dq_order_payment_lookup"},
    "clean_view_checks": checks.clean_view_checks,
    "column_profile": profile.orders_master_profile,
    "approx_column_cardinality": profile.orders_master_cardinality,
    "monthly_value_millions": exploration.monthly_value_millions,
    "top_categories_millions": exploration.top_categories_millions,
    "category_revenue_vs_score": exploration.category_revenue_vs_score,
}


# Analyses that list rows, however many there are: written by many tasks.
ROW_LISTS = {"dq_delivered_without_date", "dq_orders_without_payment", "dq_zero_payments"}


def run_folder(spark: SparkSession, name: str) -> str:
    """The default output folder of a job: the same on every run, so that a rerun
    replaces what the last one wrote."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def _written(rows: list[tuple[str, str]], spark: SparkSession) -> DataFrame:
    """One row per written dataset: its name, path and row count read back."""
    counts = [spark.read.option("header", True).csv(path)
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows")
              for name, path in rows]
    return reduce(DataFrame.unionByName, counts)


def raw_load(spark: SparkSession, folder: str, database: str = "marketplace_raw") -> DataFrame:
    """Load the nine raw extracts with their declared schemas into managed tables of
    ``database``, replacing earlier content, and report the rows stored per table.

    A missing or mistyped column rejects the load before any table is written.  A
    catalog that doesn't know the database yet gets it in a folder of its own: what another
    catalog left in the usual place stays there and isn't in the way."""
    frames = {name: read_raw(spark, folder, name, check=True) for name in RAW_TABLES}
    if not spark.catalog.databaseExists(database):
        home = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), f"{database}-{uuid.uuid4().hex}.db")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{home}'")
    for name, df in frames.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    return quality.table_row_counts({name: spark.table(f"{database}.{name}")
                                     for name in RAW_TABLES})


def stored_marketplace(spark: SparkSession, folder: str, out: str) -> Marketplace:
    """Raw tables of ``folder`` plus their master, built once and stored
    partitioned under ``out/orders_master``."""
    mp = Marketplace.open(spark, folder)
    path = os.path.join(out, "orders_master")
    write_master(mp.master, path)
    return mp.with_master(read_master(spark, path))


def orders_master(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the master, store it under ``out`` partitioned by purchase year and
    month in place of the last one, publish the four clean summaries as views of
    their names, and return the stored master."""
    mp = stored_marketplace(spark, folder, out or run_folder(spark, "marketplace"))
    for name, view in (("clean_order_reviews", mp.review_summary),
                       ("clean_order_payments", mp.payment_summary),
                       ("clean_product_categories", mp.product_categories),
                       ("clean_order_items", mp.item_summary)):
        view.createOrReplaceTempView(name)
    return mp.master


def orphan_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count the raw rows that refer to something missing, and set copies of them aside
    for repair under ``out``, in place of the last ones."""
    mp = Marketplace.open(spark, folder)
    path = os.path.join(out or run_folder(spark, "orphan-rows"), "orphans")
    references.orphan_copies(mp).write.mode("overwrite").partitionBy("reference").parquet(path)
    return references.orphan_counts(mp)


def risk_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score sellers, products and categories by late deliveries and low reviews, and write
    each page as a headed CSV folder under ``out``, in place of the last one."""
    out = out or run_folder(spark, "risk-pages")
    ensure_checkpoint_dir(spark)
    items = risk.risk_items(Marketplace.open(spark, folder)).checkpoint()
    for page in risk.PAGES:
        write_csv(items.filter(F.col("page") == page), os.path.join(out, page))
    return items


def dashboard_export(spark: SparkSession, folder: str, out: str | None = None,
                     mp: Marketplace | None = None) -> DataFrame:
    """Write the ten dashboard datasets as headed CSV folders under ``out``."""
    out = out or run_folder(spark, "dashboard")
    mp = mp or stored_marketplace(spark, folder, out)
    written = []
    for name, op in DASHBOARD_DATASETS.items():
        path = os.path.join(out, "powerbi", name)
        write_csv(op(mp), path, single_file=True)
        written.append((name, path))
    return _written(written, spark)


def model_report_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the model comparison and the forest's feature importances as CSV."""
    from emporium.models.study import LowReviewStudy
    out = out or run_folder(spark, "model-reports")
    study = LowReviewStudy(Marketplace.open(spark, folder).master)
    reports = {"final_model_results": study.model_comparison(),
               "random_forest_feature_importance": study.forest_importances()}
    written = []
    for name, df in reports.items():
        path = os.path.join(out, "reports", name)
        write_csv(df, path, single_file=True)
        written.append((name, path))
    return _written(written, spark)


def low_review_model_study(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whole model study: data profile of the model set, split, all models,
    tuned thresholds, cluster sweep, and the comparison and importance reports."""
    from emporium.models.study import LowReviewStudy, f1_gap_top_two
    out = out or run_folder(spark, "model-study")
    study = LowReviewStudy(Marketplace.open(spark, folder).master)
    comparison = study.model_comparison()
    tables = {
        "label_counts": study.label_counts(),
        "feature_missing_profile": study.feature_missing_profile(),
        "train_feature_medians": study.train_feature_medians(),
        "kmeans_sweep": study.kmeans_sweep(),
        "kmeans_cluster_sizes": study.cluster_sizes(),
        "final_model_results": comparison,
        "f1_gap_top_two": f1_gap_top_two(comparison),
        "random_forest_feature_importance": study.forest_importances(),
    }
    written = []
    for name, df in tables.items():
        path = os.path.join(out, "reports", name)
        write_csv(df, path, single_file=True)
        written.append((name, path))
    return _written(written, spark)


def full_analysis_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load, clean, build and store the master, run every analysis and write
    the analysis results and the dashboard exports under ``out``."""
    out = out or run_folder(spark, "analysis-run")
    raw_load(spark, folder, database="marketplace_raw").collect()
    mp = stored_marketplace(spark, folder, out)
    written = []
    for name, view in (("clean_order_reviews", mp.review_summary),
                       ("clean_order_payments", mp.payment_summary),
                       ("clean_product_categories", mp.product_categories),
                       ("clean_order_items", mp.item_summary)):
        path = os.path.join(out, "clean", name)
        view.write.mode("overwrite").parquet(path)
        view.sparkSession.read.parquet(path).createOrReplaceTempView(name)
    mp.master.createOrReplaceTempView("analysis_orders_master")
    for name, op in ANALYSES.items():
        path = os.path.join(out, "analyses", name)
        write_csv(op(mp), path, single_file=name not in ROW_LISTS)
        written.append((name, path))
    exports = dashboard_export(spark, folder, out, mp)
    return _written(written, spark).unionByName(exports)
