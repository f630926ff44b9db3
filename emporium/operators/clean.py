"""Cleaned per-order and per-product summaries.

Each summary collapses a child table to one row per key *before* it is joined
to orders, so payments, reviews and lines never multiply order rows.  All four
group on the key the master later joins on, so their shuffle output is
already partitioned the way the master join needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import mean2_int, money_sum

# Category labels that have no row in the translation table but are named by
# hand: raw Portuguese name -> English label.
MANUAL_CATEGORY_LABELS = {
    "pc_gamer": "PC Gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "Portable Kitchen & Food Prep",
}
# Label given to products whose category name is missing altogether.
UNKNOWN_CATEGORY = "Unknown Category"


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: mean score (2 dp), review rows, first
    creation date and last answer time.  Every review row counts, including
    exact repeats and rows sharing a review_id with another order."""
    return (reviews.groupBy("order_id").agg(
        mean2_int("review_score").alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
        F.min("review_creation_date").alias("first_review_date"),
        F.max("review_answer_timestamp").alias("last_review_answer_date")))


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """One row per paid order: exact payment total, payment rows, distinct
    payment types and the largest number of installments.

    Payment types come from a small fixed set, so their distinct count is
    the size of a per-order set (bounded by the number of types); that keeps
    the summary to a single shuffle instead of the two a distinct aggregate
    needs."""
    return (payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_row_count"),
        F.size(F.collect_set("payment_type")).cast("long").alias("payment_type_count"),
        F.max("payment_installments").alias("max_installments")))


def category_label(raw_name, english_name):
    """Clean label of a category from its raw name and its translation."""
    raw = F.col(raw_name) if isinstance(raw_name, str) else raw_name
    eng = F.col(english_name) if isinstance(english_name, str) else english_name
    label = F.when(raw.isNull(), F.lit(UNKNOWN_CATEGORY))
    for name, text in MANUAL_CATEGORY_LABELS.items():
        label = label.when(raw == name, F.lit(text))
    return label.otherwise(eng)


def clean_product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """One row per product with its clean English category label.

    The translation table is a fixed dimension (one row per category), so it
    is broadcast; the product table itself is never shuffled here."""
    names = F.broadcast(category_names.select(
        "product_category_name", "product_category_name_english"))
    joined = products.join(names, "product_category_name", "left")
    return joined.select(
        "product_id",
        category_label("product_category_name", "product_category_name_english")
        .alias("category_name_clean"),
        F.col("product_category_name").alias("original_category_name"),
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]


def unique_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines (the columns the analyses use) with exact repeats counted once.

    Rows sharing (order_id, order_item_id) are copies of one line, so a plain
    ``distinct`` over the used columns drops exactly the copies.  It runs as a
    hash aggregate keyed on the whole row, which also spreads a very large
    order over many tasks."""
    return order_lines.select(*LINE_COLUMNS).distinct()


def _line_categories(unique_lines: DataFrame, product_categories: DataFrame) -> DataFrame:
    cats = product_categories.select("product_id", "category_name_clean")
    return unique_lines.join(cats, "product_id", "left")


def clean_order_items(unique_lines: DataFrame, product_categories: DataFrame) -> DataFrame:
    """One row per order with lines: line and distinct product/seller counts,
    exact price and freight sums, and the sorted, comma-joined distinct clean
    categories (null when none).

    The category list is collected from (order, category) pairs, so its size
    per order is bounded by the number of categories, not by the lines."""
    lines = _line_categories(unique_lines, product_categories)
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_row_count"),
        F.countDistinct("product_id").alias("unique_product_count"),
        F.countDistinct("seller_id").alias("unique_seller_count"),
        money_sum("price").alias("total_item_price"),
        money_sum("freight_value").alias("total_freight_value"),
        F.collect_set("category_name_clean").alias("_cats"))
    return sums.select(
        "order_id", "item_row_count", "unique_product_count", "unique_seller_count",
        "total_item_price", "total_freight_value",
        (F.col("total_item_price") + F.col("total_freight_value"))
        .cast("decimal(18,2)").alias("total_order_item_value"),
        F.when(F.size("_cats") > 0, F.array_join(F.array_sort("_cats"), ","))
        .alias("product_categories"))


def order_line_facts(unique_lines: DataFrame, product_categories: DataFrame,
                     review_summary: DataFrame) -> DataFrame:
    """Unique lines with their product's clean category and their order's mean
    review score (null when the order has no review)."""
    lines = _line_categories(unique_lines, product_categories)
    scores = review_summary.select("order_id", "avg_review_score")
    return lines.join(scores, "order_id", "left")
