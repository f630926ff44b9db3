"""Every analysis as a job over a folder of raw Parquet extracts.

Each function here takes ``(spark, folder)``, opens the nine raw tables under
``folder`` with their declared schemas and returns the analysis as a lazy
DataFrame.  Thresholds keep their default values; call the operator
functions directly (``emporium.operators.*``) to pass other ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import (checks, clean, customers, dashboard, delivery, exploration, history,
                                orders, places, profile, quality, revenue, sellers)
from emporium.operators import master as master_ops
from emporium.sources.marketplace import Marketplace

Job = Callable[[SparkSession, str], DataFrame]


def over_folder(op: Callable[..., DataFrame], **params) -> Job:
    """Turn an operator on a Marketplace into a job on a folder of extracts."""

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return op(Marketplace.open(spark, folder), **params)

    job.__name__ = op.__name__
    job.__qualname__ = op.__name__
    job.__doc__ = op.__doc__
    return job


def _view(name: str) -> Job:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(Marketplace.open(spark, folder), name)
    return job


# -- clean summaries and master ------------------------------------------
clean_order_reviews = _view("review_summary")
clean_order_payments = _view("payment_summary")
clean_product_categories = _view("product_categories")
clean_order_items = _view("item_summary")
orders_master = over_folder(master_ops.orders_master)

# -- dashboard -----------------------------------------------------------
dashboard_headline_kpis = over_folder(dashboard.dashboard_headline_kpis)
dashboard_delivery_kpis = over_folder(dashboard.dashboard_delivery_kpis)
monthly_revenue_trend = over_folder(dashboard.monthly_revenue_trend)
state_revenue_dashboard = over_folder(dashboard.state_revenue_dashboard)
category_performance = over_folder(revenue.category_performance)
delay_severity = over_folder(delivery.delay_severity)
review_group_distribution = over_folder(dashboard.review_group_distribution)
order_status_distribution = over_folder(dashboard.order_status_distribution)
state_delivery_performance = over_folder(dashboard.state_delivery_performance)
city_delivery_risk = over_folder(dashboard.city_delivery_risk)
executive_summary = over_folder(dashboard.executive_summary)
payment_type_distribution = over_folder(revenue.payment_type_distribution)
seller_risk_table = over_folder(sellers.seller_risk_table)
top_states_by_late_rate = over_folder(dashboard.top_states_by_late_rate)

# -- delivery ------------------------------------------------------------
delivery_overview = over_folder(delivery.delivery_overview)
late_vs_on_time_scores = over_folder(delivery.late_vs_on_time_scores)
review_group_by_delivery_status = over_folder(delivery.review_group_by_delivery_status)
delay_stats_by_status = over_folder(delivery.delay_stats_by_status)
delay_bucket_scores = over_folder(delivery.delay_bucket_scores)
state_late_rates_reviewed = over_folder(delivery.state_late_rates_reviewed)
top_states_by_late_orders = over_folder(delivery.top_states_by_late_orders)
top_cities_by_late_orders = over_folder(delivery.top_cities_by_late_orders)
late_order_cities = over_folder(delivery.late_order_cities)
monthly_late_trend = over_folder(delivery.monthly_late_trend)
worst_late_months = over_folder(delivery.worst_late_months)
delivery_kpis_reviewed = over_folder(delivery.delivery_kpis_reviewed)
delivery_kpis_all = over_folder(delivery.delivery_kpis_all)

# -- revenue -------------------------------------------------------------
revenue_overview = over_folder(revenue.revenue_overview)
revenue_by_status = over_folder(revenue.revenue_by_status)
delivered_paid_revenue = over_folder(revenue.delivered_paid_revenue)
monthly_revenue = over_folder(revenue.monthly_revenue)
top_revenue_months = over_folder(revenue.top_revenue_months)
revenue_by_state = over_folder(revenue.revenue_by_state)
state_order_value_paid = over_folder(revenue.state_order_value_paid)
revenue_by_review_group = over_folder(revenue.revenue_by_review_group)
revenue_by_delivery_outcome = over_folder(revenue.revenue_by_delivery_outcome)
top_categories_by_revenue = over_folder(revenue.top_categories_by_revenue)
lowest_scored_categories = over_folder(revenue.lowest_scored_categories)
highest_scored_categories = over_folder(revenue.highest_scored_categories)
revenue_kpis = over_folder(revenue.revenue_kpis)

# -- sellers -------------------------------------------------------------
top_sellers_by_revenue = over_folder(sellers.top_sellers_by_revenue)
lowest_scored_sellers = over_folder(sellers.lowest_scored_sellers)
seller_late_rates = over_folder(sellers.seller_late_rates)
state_route_late_rates = over_folder(sellers.state_route_late_rates)
seller_category_revenue = over_folder(sellers.seller_category_revenue)
seller_category_low_scores = over_folder(sellers.seller_category_low_scores)
marketplace_kpis = over_folder(sellers.marketplace_kpis)
top_risky_sellers = over_folder(sellers.top_risky_sellers)

# -- checks, profiles and chart datasets --------------------------------
clean_view_checks = over_folder(checks.clean_view_checks)
column_profile = over_folder(profile.orders_master_profile)
approx_column_cardinality = over_folder(profile.orders_master_cardinality)
monthly_value_millions = over_folder(exploration.monthly_value_millions)
top_categories_millions = over_folder(exploration.top_categories_millions)
category_revenue_vs_score = over_folder(exploration.category_revenue_vs_score)

# -- data quality --------------------------------------------------------
dq_table_row_counts = over_folder(quality.dq_table_row_counts)
dq_orders_by_status = over_folder(quality.dq_orders_by_status)
dq_missing_delivery_dates = over_folder(quality.dq_missing_delivery_dates)
dq_reviews_by_score = over_folder(quality.dq_reviews_by_score)
dq_payments_by_type = over_folder(quality.dq_payments_by_type)
dq_order_date_nulls = over_folder(quality.dq_order_date_nulls)
dq_missing_delivery_by_status = over_folder(quality.dq_missing_delivery_by_status)
dq_delivered_without_date = over_folder(quality.dq_delivered_without_date)
dq_duplicate_keys = over_folder(quality.dq_duplicate_keys)
dq_multi_review_summary = over_folder(quality.dq_multi_review_summary)
dq_top_multi_review_orders = over_folder(quality.dq_top_multi_review_orders)
dq_orders_without_payment = over_folder(quality.dq_orders_without_payment)
dq_payment_rows_histogram = over_folder(quality.dq_payment_rows_histogram)
dq_payment_value_profile = over_folder(quality.dq_payment_value_profile)
dq_zero_payments = over_folder(quality.dq_zero_payments)
dq_top_orders_by_payment_rows = over_folder(quality.dq_top_orders_by_payment_rows)
dq_price_freight_profile = over_folder(quality.dq_price_freight_profile)
dq_products_missing_category = over_folder(quality.dq_products_missing_category)
dq_untranslated_category_count = over_folder(quality.dq_untranslated_category_count)
dq_missing_category_sales = over_folder(quality.dq_missing_category_sales)
dq_missing_category_items_by_status = over_folder(quality.dq_missing_category_items_by_status)
dq_untranslated_categories = over_folder(quality.dq_untranslated_categories)
dq_untranslated_category_sales = over_folder(quality.dq_untranslated_category_sales)
dq_location_completeness = over_folder(quality.dq_location_completeness)


def dq_order_payment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows of the order with the most payment rows, in sequence."""
    mp = Marketplace.open(spark, folder)
    return quality.dq_order_payment_lookup(mp, quality.busiest_payment_order(mp))


# -- sellers' records, places and customers -------------------------------
seller_history_at_purchase = over_folder(history.seller_history_at_purchase)
seller_late_causes = over_folder(sellers.seller_late_causes)
delivery_distance_effect = over_folder(places.delivery_distance_effect)
geo_point_quality = over_folder(places.geo_point_quality)
customer_segments = over_folder(customers.customer_segments)
low_review_words = over_folder(customers.low_review_words)
repurchase_after_delivery = over_folder(customers.repurchase_after_delivery)
also_bought = over_folder(customers.also_bought)
city_spellings = over_folder(places.city_spellings)

# -- open orders and payments ---------------------------------------------
payment_reconciliation = over_folder(orders.payment_reconciliation)
daily_open_orders = over_folder(orders.daily_open_orders)


# -- low-review model study ----------------------------------------------
def _study(spark: SparkSession, folder: str):
    from emporium.models.study import LowReviewStudy
    return LowReviewStudy(Marketplace.open(spark, folder).master)


def low_review_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and share per low-review flag, for all reviewed orders, train and test."""
    return _study(spark, folder).label_counts()


def model_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified, seeded 80/20 train-test assignment of reviewed orders."""
    return _study(spark, folder).assignment()


def feature_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percent of each model feature, most missing first."""
    return _study(spark, folder).feature_missing_profile()


def train_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median of each numeric model feature over the train rows."""
    return _study(spark, folder).train_feature_medians()


def logistic_low_review(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced logistic regression scores of the test orders."""
    return _study(spark, folder).logistic()


def random_forest_low_review(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced random forest scores of the test orders."""
    return _study(spark, folder).random_forest()


def boosted_trees_low_review(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the test orders under three boosted-tree configurations."""
    return _study(spark, folder).boosted_all()


def balanced_forest_low_review(spark: SparkSession, folder: str) -> DataFrame:
    """Undersampling-balanced random forest scores of the test orders."""
    return _study(spark, folder).balanced_forest()


def delivery_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Days that deliveries will take, forecast at purchase, and days to promise."""
    from emporium.models.delivery_time import delivery_time_forecast as forecast
    return forecast(Marketplace.open(spark, folder))


def preshipment_low_review(spark: SparkSession, folder: str) -> DataFrame:
    """Low-review probability of recent orders, from what was known when they were placed."""
    from emporium.models.preshipment import preshipment_low_review as score
    return score(Marketplace.open(spark, folder))


def knn_imputed_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest on KNN-imputed features, at its F1-best threshold."""
    return _study(spark, folder).knn_imputed_forest()


def cluster_feature_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest with a k-means cluster feature, at its F1-best threshold."""
    return _study(spark, folder).cluster_feature_forest()


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and metrics of the random forest's test scores."""
    from emporium.models.evaluate import binary_metrics as metrics
    return metrics(_study(spark, folder).random_forest())


def f1_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """F1-best probability threshold of the random forest's test scores."""
    from emporium.models.evaluate import f1_best_threshold as best
    return best(_study(spark, folder).random_forest())


def rescore_at_threshold(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The random forest's test scores re-labelled at a given threshold."""
    from emporium.models.evaluate import rescore_at_threshold as rescore
    return rescore(_study(spark, folder).random_forest(), threshold)


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia and silhouette of k-means for k = 3..8 on the encoded train rows."""
    return _study(spark, folder).kmeans_sweep()


def kmeans_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test orders per cluster of the six-cluster k-means."""
    return _study(spark, folder).cluster_sizes()


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of every low-review model, best F1 first."""
    return _study(spark, folder).model_comparison()


def model_class_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of both classes, with their means, for every low-review model."""
    return _study(spark, folder).class_reports()


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importances of the random forest's encoded features."""
    return _study(spark, folder).forest_importances()


def f1_gap_top_two(spark: SparkSession, folder: str) -> DataFrame:
    """F1 gap between the best and the second-best model."""
    from emporium.models.study import f1_gap_top_two as gap
    return gap(_study(spark, folder).model_comparison())


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_")
           and name not in ("over_folder", "Marketplace", "Job", "Callable", "DataFrame",
                            "SparkSession")]
