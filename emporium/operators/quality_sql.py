"""Plain-SQL statements (DuckDB) of the data-quality checks over the raw tables."""

from __future__ import annotations

from emporium.functions.sqltext import mean_money

QUALITY_SQL: dict[str, str] = {
    "dq_table_row_counts": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for t in ("shop_orders", "shop_customers", "order_lines", "order_payments",
                  "order_reviews", "products", "sellers", "category_names", "geo_points")),
    "dq_orders_by_status": ("SELECT order_status, count(*) AS total_orders FROM shop_orders "
                            "GROUP BY 1 ORDER BY total_orders DESC, order_status"),
    "dq_missing_delivery_dates": ("SELECT count(*) FILTER (WHERE order_delivered_customer_date "
                                  "IS NULL) AS missing_delivery_dates FROM shop_orders"),
    "dq_reviews_by_score": ("SELECT review_score, count(*) AS total_reviews FROM order_reviews "
                            "GROUP BY 1"),
    "dq_payments_by_type": ("SELECT payment_type, count(*) AS total_payments FROM order_payments "
                            "GROUP BY 1"),
    "dq_order_date_nulls": (
        "SELECT count(*) - count(order_purchase_timestamp) AS missing_purchase, "
        "count(*) - count(order_approved_at) AS missing_approved, "
        "count(*) - count(order_delivered_carrier_date) AS missing_carrier, "
        "count(*) - count(order_delivered_customer_date) AS missing_delivered, "
        "count(*) - count(order_estimated_delivery_date) AS missing_estimated FROM shop_orders"),
    "dq_missing_delivery_by_status": (
        "SELECT order_status, count(*) AS total_orders, "
        "count(*) - count(order_delivered_customer_date) AS missing_delivery_date "
        "FROM shop_orders GROUP BY 1"),
    "dq_delivered_without_date": (
        "SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
        "order_delivered_carrier_date, order_estimated_delivery_date FROM shop_orders "
        "WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL"),
    "dq_duplicate_keys": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{label}' AS key_columns, count(*) AS total_rows, "
        f"count(DISTINCT {key}) AS unique_keys, count(*) - count(DISTINCT {key}) AS duplicate_rows "
        f"FROM {t}"
        for t, label, key in (
            ("shop_orders", "order_id", "order_id"),
            ("shop_customers", "customer_id", "customer_id"),
            ("products", "product_id", "product_id"),
            ("sellers", "seller_id", "seller_id"),
            ("order_reviews", "order_id", "order_id"),
            ("order_reviews", "review_id", "review_id"),
            ("order_payments", "order_id", "order_id"),
            ("order_lines", "order_id+order_item_id", "(order_id, order_item_id)"))),
    "dq_multi_review_summary": (
        "SELECT count(*) AS orders_with_multiple_reviews, coalesce(sum(n - 1), 0)::BIGINT AS "
        "extra_review_rows, max(n) AS max_reviews_per_order FROM (SELECT order_id, count(*) AS n "
        "FROM order_reviews GROUP BY 1 HAVING count(*) > 1)"),
    "dq_top_multi_review_orders": (
        "SELECT order_id, count(*) AS review_count FROM order_reviews GROUP BY 1 "
        "HAVING count(*) > 1 ORDER BY review_count DESC, order_id LIMIT 20"),
    "dq_orders_without_payment": (
        "SELECT DISTINCT order_id, customer_id, order_status FROM shop_orders o WHERE NOT EXISTS "
        "(SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)"),
    "dq_payment_rows_histogram": (
        "SELECT n AS payment_rows, count(*) AS order_count FROM (SELECT order_id, count(*) AS n "
        "FROM order_payments GROUP BY 1) GROUP BY 1 ORDER BY 1"),
    "dq_payment_value_profile": (
        "SELECT count(*) AS total_payment_rows, count(*) - count(payment_value) AS "
        "missing_payment_value, count(*) FILTER (WHERE payment_value < 0) AS "
        "negative_payment_value, count(*) FILTER (WHERE payment_value = 0) AS zero_payment_value, "
        "min(payment_value)::DECIMAL(18,2) AS min_payment_value, "
        "max(payment_value)::DECIMAL(18,2) AS max_payment_value, "
        f"{mean_money('payment_value')} AS avg_payment_value FROM order_payments"),
    "dq_zero_payments": (
        "SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, "
        "p.payment_value::DECIMAL(18,2) AS payment_value, o.order_status FROM order_payments p "
        "LEFT JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) o "
        "ON p.order_id = o.order_id WHERE p.payment_value = 0"),
    "dq_top_orders_by_payment_rows": (
        "SELECT order_id, count(*) AS payment_rows, sum(payment_value)::DECIMAL(18,2) AS "
        "total_payment_value FROM order_payments GROUP BY 1 "
        "ORDER BY payment_rows DESC, order_id LIMIT 10"),
    "dq_order_payment_lookup": (
        "SELECT order_id, payment_sequential, payment_type, payment_installments, "
        "payment_value::DECIMAL(18,2) AS payment_value FROM order_payments WHERE order_id = "
        "(SELECT order_id FROM order_payments GROUP BY 1 ORDER BY count(*) DESC, order_id LIMIT 1) "
        "ORDER BY payment_sequential"),
    "dq_price_freight_profile": (
        "SELECT count(*) AS total_item_rows, count(*) - count(price) AS missing_price, "
        "count(*) FILTER (WHERE price < 0) AS negative_price, "
        "count(*) FILTER (WHERE price = 0) AS zero_price, "
        "count(*) - count(freight_value) AS missing_freight, "
        "count(*) FILTER (WHERE freight_value < 0) AS negative_freight, "
        "count(*) FILTER (WHERE freight_value = 0) AS zero_freight, "
        "min(price)::DECIMAL(18,2) AS min_price, max(price)::DECIMAL(18,2) AS max_price, "
        f"{mean_money('price')} AS avg_price, min(freight_value)::DECIMAL(18,2) AS min_freight, "
        f"max(freight_value)::DECIMAL(18,2) AS max_freight, {mean_money('freight_value')} "
        "AS avg_freight FROM order_lines"),
    "dq_products_missing_category": (
        "SELECT count(*) AS total_products, count(*) - count(product_category_name) AS "
        "missing_category FROM products"),
    "dq_untranslated_category_count": (
        "SELECT count(*) AS untranslated_products FROM products p WHERE product_category_name "
        "IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM "
        "category_names)"),
    "dq_untranslated_categories": (
        "SELECT product_category_name, count(*) AS product_count FROM products WHERE "
        "product_category_name IS NOT NULL AND product_category_name NOT IN "
        "(SELECT product_category_name FROM category_names) GROUP BY 1"),
    "dq_untranslated_category_sales": (
        "SELECT p.product_category_name, count(DISTINCT p.product_id) AS product_count, "
        "count(l.order_id) AS item_rows, sum(l.price)::DECIMAL(18,2) AS total_item_revenue "
        "FROM products p LEFT JOIN order_lines l ON p.product_id = l.product_id "
        "WHERE p.product_category_name IS NOT NULL AND p.product_category_name NOT IN "
        "(SELECT product_category_name FROM category_names) GROUP BY 1"),
    "dq_missing_category_sales": (
        "SELECT count(DISTINCT p.product_id) AS missing_category_products, count(l.order_id) AS "
        "item_rows, sum(l.price)::DECIMAL(18,2) AS revenue FROM products p LEFT JOIN order_lines l "
        "ON p.product_id = l.product_id WHERE p.product_category_name IS NULL"),
    "dq_missing_category_items_by_status": (
        "SELECT o.order_status, count(*) AS item_count, sum(l.price)::DECIMAL(18,2) AS total_price "
        "FROM order_lines l JOIN products p ON l.product_id = p.product_id "
        "JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) o "
        "ON l.order_id = o.order_id WHERE p.product_category_name IS NULL GROUP BY 1"),
    "dq_location_completeness": (
        "SELECT 'customers' AS entity, count(*) AS total_rows, count(*) - count(customer_city) AS "
        "missing_city, count(*) - count(customer_state) AS missing_state, "
        "count(DISTINCT customer_state) AS unique_states FROM shop_customers UNION ALL "
        "SELECT 'sellers', count(*), count(*) - count(seller_city), count(*) - count(seller_state), "
        "count(DISTINCT seller_state) FROM sellers"),
}

QUALITY_ORDERED = {"dq_orders_by_status", "dq_top_multi_review_orders",
                   "dq_top_orders_by_payment_rows", "dq_order_payment_lookup",
                   "dq_payment_rows_histogram"}
