"""Plain-SQL statements of query results, by query name, for DuckDB over the
raw tables registered as views under their own names."""

from __future__ import annotations

from emporium.operators import customers, history, master, orders, places, references, risk, sellers
from emporium.operators.analysis_sql import ANALYSIS_SQL
from emporium.operators.quality_sql import QUALITY_SQL

REFERENCE_SQL: dict[str, str] = {
    "orders_master": master.ORDERS_MASTER_SQL,
    **ANALYSIS_SQL,
    **QUALITY_SQL,
    "seller_history_at_purchase": history.SELLER_HISTORY_SQL,
    "seller_late_causes": sellers.SELLER_LATE_CAUSES_SQL,
    "delivery_distance_effect": places.DELIVERY_DISTANCE_SQL,
    "geo_point_quality": places.GEO_POINT_QUALITY_SQL,
    "customer_segments": customers.CUSTOMER_SEGMENTS_SQL,
    "orphan_rows": references.ORPHAN_ROWS_SQL,
    "low_review_words": customers.LOW_REVIEW_WORDS_SQL,
    "repurchase_after_delivery": customers.REPURCHASE_SQL,
    "also_bought": customers.ALSO_BOUGHT_SQL,
    "payment_reconciliation": orders.PAYMENT_RECONCILIATION_SQL,
    "daily_open_orders": orders.DAILY_OPEN_ORDERS_SQL,
    "risk_pages": risk.RISK_PAGES_SQL,
}
