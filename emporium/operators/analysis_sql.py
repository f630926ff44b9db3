"""Plain-SQL statements (DuckDB) of the master-based analyses.

Each constant restates one analysis over the raw tables, reusing the CTEs of
the master statement; tests compare the Spark result with it row for row.
"""

from __future__ import annotations

from emporium.functions.sqltext import mean_2dp, mean_money, pct2
from emporium.operators.master import ORDERS_MASTER_CTE as M

DLV = ("orders_master WHERE order_status = 'delivered' "
       "AND order_delivered_customer_date IS NOT NULL")
DLV_REV = DLV + " AND avg_review_score IS NOT NULL"
LATE = "count(*) FILTER (WHERE is_late = 1)"
ON_TIME = "count(*) FILTER (WHERE is_late = 0)"
STATUS = "CASE WHEN is_late = 1 THEN 'Late' WHEN is_late = 0 THEN 'On Time' END"
LATE_METRICS = (f"count(*) AS delivered_orders, {LATE} AS late_orders, "
                f"{pct2(LATE, 'count(*)')} AS late_order_rate, "
                f"{mean_2dp('avg_review_score')} AS avg_review_score")
BUCKET = ("CASE WHEN delay_days < -7 THEN 1 WHEN delay_days < 0 THEN 2 WHEN delay_days = 0 THEN 3 "
          "WHEN delay_days <= 3 THEN 4 WHEN delay_days <= 7 THEN 5 ELSE 6 END")
BUCKET_LABEL = ("CASE b WHEN 1 THEN 'More than 7 Days Early' WHEN 2 THEN '1 to 7 Days Early' "
                "WHEN 3 THEN 'Delivered On Estimated Date' WHEN 4 THEN '1 to 3 Days Late' "
                "WHEN 5 THEN '4 to 7 Days Late' ELSE 'More than 7 Days Late' END")


def _kpis9(where: str) -> str:
    late_score = "CASE WHEN is_late = 1 THEN avg_review_score END"
    on_time_score = "CASE WHEN is_late = 0 THEN avg_review_score END"
    return (f"{M}\nSELECT count(*) AS delivered_orders, {LATE} AS late_orders, "
            f"{ON_TIME} AS on_time_orders, {pct2(LATE, 'count(*)')} AS late_order_rate, "
            f"{mean_2dp('delivery_days')} AS avg_delivery_days, "
            f"{mean_2dp('delay_days')} AS avg_delay_days, "
            f"{mean_2dp('avg_review_score')} AS overall_avg_review_score, "
            f"{mean_2dp(late_score)} AS avg_late_order_review_score, "
            f"{mean_2dp(on_time_score)} AS avg_on_time_order_review_score FROM {where}")


DELIVERED_VALUE = "CASE WHEN order_status = 'delivered' THEN total_payment_value END"

PAID_AGGS = (f"count(*) AS total_orders, sum(total_payment_value)::DECIMAL(18,2) AS "
             f"total_payment_value, {mean_money('total_payment_value')} AS avg_order_value")

HEADLINE = (f"count(*) AS total_orders, count(total_payment_value) AS paid_orders, "
            f"sum(total_payment_value)::DECIMAL(18,2) AS total_payment_value, "
            f"{mean_money('total_payment_value')} AS avg_order_value, "
            f"{mean_2dp('avg_review_score')} AS avg_review_score, "
            f"count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders, "
            f"count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders")

LINES = (M + """,
lf AS (SELECT ol.*, pc.category_name_clean, rv.avg_review_score
       FROM ol LEFT JOIN pc ON ol.product_id = pc.product_id
       LEFT JOIN rv ON ol.order_id = rv.order_id)""")

CATEGORY = (LINES + f""",
cat AS (SELECT category_name_clean AS product_category, count(*) AS item_rows,
        count(DISTINCT order_id) AS total_orders,
        sum(price + freight_value)::DECIMAL(18,2) AS total_item_revenue,
        {mean_money('price')} AS avg_item_price, {mean_2dp('avg_review_score')} AS avg_review_score,
        sum(price)::DECIMAL(18,2) AS total_item_price,
        sum(freight_value)::DECIMAL(18,2) AS total_freight_value
        FROM lf GROUP BY 1)""")
CAT_COLS = "product_category, item_rows, total_orders, total_item_revenue, avg_item_price, avg_review_score"

SELLER_BASE = (M + f""",
pairs AS (SELECT seller_id, order_id, sum(price + freight_value) AS rev FROM ol GROUP BY 1, 2),
base AS (SELECT p.seller_id, p.rev, m.is_late, m.avg_review_score
         FROM pairs p JOIN orders_master m ON p.order_id = m.order_id
         WHERE m.order_status = 'delivered' AND m.order_delivered_customer_date IS NOT NULL),
sd AS (SELECT seller_id, count(*) AS delivered_orders, {LATE} AS late_orders,
       {pct2(LATE, 'count(*)')} AS late_order_rate,
       sum(rev)::DECIMAL(18,2) AS total_item_revenue,
       {mean_2dp('avg_review_score')} AS avg_review_score
       FROM base GROUP BY seller_id HAVING count(*) >= 50),
risk AS (SELECT sd.seller_id, s.seller_city, s.seller_state, delivered_orders, late_orders,
         late_order_rate, total_item_revenue, avg_review_score
         FROM sd LEFT JOIN sellers s ON sd.seller_id = s.seller_id
         WHERE avg_review_score < 3.8 OR late_order_rate >= 15
         ORDER BY total_item_revenue DESC, sd.seller_id LIMIT 15)""")

SELLER_LINES = (LINES + f""",
sl AS (SELECT seller_id, count(*) AS item_rows, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_id) AS unique_products,
       sum(price)::DECIMAL(18,2) AS total_item_price,
       sum(freight_value)::DECIMAL(18,2) AS total_freight_value,
       sum(price + freight_value)::DECIMAL(18,2) AS total_item_revenue,
       {mean_2dp('avg_review_score')} AS avg_review_score FROM lf GROUP BY seller_id)""")

SELLER_CATEGORY = (LINES + f""",
sc AS (SELECT lf.seller_id, s.seller_city, s.seller_state, lf.category_name_clean AS product_category,
       count(*) AS item_rows, count(DISTINCT lf.order_id) AS total_orders,
       sum(price + freight_value)::DECIMAL(18,2) AS total_item_revenue,
       {mean_2dp('lf.avg_review_score')} AS avg_review_score
       FROM lf LEFT JOIN sellers s ON lf.seller_id = s.seller_id
       GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT lf.order_id) >= 50)""")
SC_KEYS = ("seller_id, seller_city NULLS FIRST, seller_state NULLS FIRST, "
           "product_category NULLS FIRST")

MONTH_TREND = (f"{M}\nSELECT purchase_year, purchase_month, {LATE_METRICS} FROM {DLV_REV} "
               f"GROUP BY 1, 2 HAVING count(*) >= 100")

STATE_DELIVERY = (f"{M}\nSELECT customer_state, {LATE_METRICS} FROM {DLV} "
                  f"AND customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 100")

TREND = (f"{M}\nSELECT purchase_year, purchase_month, purchase_year || '-' || purchase_month "
         f"AS year_month, {PAID_AGGS}, {mean_2dp('avg_review_score')} AS avg_review_score "
         f"FROM orders_master WHERE total_payment_value IS NOT NULL GROUP BY 1, 2 "
         f"HAVING count(*) >= 100 ORDER BY year_month")

ANALYSIS_SQL: dict[str, str] = {
    # delivery
    "delivery_overview": (f"{M}\nSELECT count(*) AS delivered_orders, {LATE} AS late_orders, "
                          f"{ON_TIME} AS on_time_orders, {pct2(LATE, 'count(*)')} AS "
                          f"late_order_rate FROM {DLV}"),
    "late_vs_on_time_scores": (f"{M}\nSELECT {STATUS} AS delivery_status, count(*) AS "
                               f"total_orders, {mean_2dp('avg_review_score')} AS avg_review_score "
                               f"FROM {DLV_REV} GROUP BY 1"),
    "review_group_by_delivery_status": (
        f"{M},\ng AS (SELECT {STATUS} AS delivery_status, review_group, count(*) AS total_orders "
        f"FROM {DLV_REV} GROUP BY 1, 2)\nSELECT delivery_status, review_group, total_orders, "
        f"{pct2('total_orders', 'sum(total_orders) OVER (PARTITION BY delivery_status)')} "
        f"AS percentage_within_delivery_status FROM g"),
    "delay_stats_by_status": (
        f"{M}\nSELECT {STATUS} AS delivery_status, count(*) AS total_orders, "
        f"{mean_2dp('delay_days')} AS avg_delay_days, min(delay_days) AS min_delay_days, "
        f"max(delay_days) AS max_delay_days, {mean_2dp('avg_review_score')} AS avg_review_score "
        f"FROM {DLV_REV} AND delay_days IS NOT NULL GROUP BY 1"),
    "delay_bucket_scores": (
        f"{M},\ng AS (SELECT {BUCKET} AS b, count(*) AS total_orders, "
        f"{mean_2dp('avg_review_score')} AS avg_review_score FROM {DLV_REV} "
        f"AND delay_days IS NOT NULL GROUP BY 1)\n"
        f"SELECT {BUCKET_LABEL} AS delay_bucket, total_orders, avg_review_score FROM g"),
    "delay_severity": (
        f"{M},\ng AS (SELECT {BUCKET} AS b, count(*) AS total_orders, "
        f"{mean_2dp('avg_review_score')} AS avg_review_score FROM {DLV_REV} "
        f"AND delay_days IS NOT NULL GROUP BY 1)\n"
        f"SELECT b::INTEGER AS delay_sort_order, {BUCKET_LABEL} AS delay_bucket, total_orders, "
        f"avg_review_score FROM g ORDER BY b"),
    "state_late_rates_reviewed": (f"{M}\nSELECT customer_state, {LATE_METRICS} FROM {DLV_REV} "
                                  f"AND customer_state IS NOT NULL GROUP BY 1 "
                                  f"HAVING count(*) >= 100"),
    "top_states_by_late_orders": (f"{M}\nSELECT customer_state, {LATE_METRICS} FROM {DLV_REV} "
                                  f"AND customer_state IS NOT NULL GROUP BY 1 "
                                  f"ORDER BY late_orders DESC, customer_state LIMIT 10"),
    "top_cities_by_late_orders": (
        f"{M}\nSELECT customer_state, customer_city, {LATE_METRICS} FROM {DLV_REV} "
        f"AND customer_state IS NOT NULL AND customer_city IS NOT NULL GROUP BY 1, 2 "
        f"HAVING count(*) >= 100 ORDER BY late_orders DESC, customer_state, customer_city LIMIT 15"),
    "late_order_cities": (
        f"{M}\nSELECT customer_state, customer_city, count(*) AS late_orders, "
        f"{mean_2dp('avg_review_score')} AS avg_late_order_review_score, "
        f"{mean_2dp('delay_days')} AS avg_delay_days FROM {DLV_REV} AND is_late = 1 "
        f"AND customer_state IS NOT NULL AND customer_city IS NOT NULL GROUP BY 1, 2 "
        f"HAVING count(*) >= 50 ORDER BY late_orders DESC, customer_state, customer_city LIMIT 15"),
    "monthly_late_trend": MONTH_TREND,
    "worst_late_months": (f"SELECT * FROM ({MONTH_TREND}) ORDER BY late_order_rate DESC, "
                          f"purchase_year, purchase_month LIMIT 10"),
    "delivery_kpis_reviewed": _kpis9(DLV_REV),
    "delivery_kpis_all": _kpis9(DLV),
    # dashboard
    "dashboard_headline_kpis": f"{M}\nSELECT {HEADLINE} FROM orders_master",
    "executive_summary": (
        f"{M}\nSELECT {HEADLINE}, "
        + pct2(LATE, "count(*) FILTER (WHERE order_status = 'delivered' AND "
                     "order_delivered_customer_date IS NOT NULL)")
        + " AS late_order_rate FROM orders_master"),
    "dashboard_delivery_kpis": (
        f"{M}\nSELECT count(*) AS delivered_orders_with_valid_dates, {LATE} AS late_orders, "
        f"{ON_TIME} AS on_time_orders, {pct2(LATE, 'count(*)')} AS late_order_rate, "
        f"{mean_2dp('delivery_days')} AS avg_delivery_days, "
        f"{mean_2dp('delay_days')} AS avg_delay_days, "
        f"{mean_2dp('CASE WHEN is_late = 1 THEN avg_review_score END')} "
        f"AS avg_late_order_review_score, "
        f"{mean_2dp('CASE WHEN is_late = 0 THEN avg_review_score END')} "
        f"AS avg_on_time_order_review_score FROM {DLV}"),
    "monthly_revenue_trend": TREND,
    "state_revenue_dashboard": (
        f"{M}\nSELECT customer_state, {PAID_AGGS}, "
        f"{mean_2dp('avg_review_score')} AS avg_review_score FROM orders_master "
        f"WHERE customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 100"),
    "review_group_distribution": (
        f"{M},\ng AS (SELECT review_group, count(*) AS total_orders FROM orders_master GROUP BY 1)\n"
        f"SELECT review_group, total_orders, {pct2('total_orders', 'sum(total_orders) OVER ()')} "
        f"AS percentage_of_orders FROM g"),
    "order_status_distribution": (
        f"{M},\ng AS (SELECT order_status, count(*) AS total_orders FROM orders_master GROUP BY 1)\n"
        f"SELECT order_status, total_orders, {pct2('total_orders', 'sum(total_orders) OVER ()')} "
        f"AS percentage_of_orders FROM g"),
    "state_delivery_performance": STATE_DELIVERY,
    "top_states_by_late_rate": (f"SELECT * FROM ({STATE_DELIVERY}) ORDER BY late_order_rate DESC, "
                                f"late_orders DESC, customer_state LIMIT 10"),
    "city_delivery_risk": (
        f"{M}\nSELECT customer_state, customer_city, {LATE_METRICS} FROM {DLV} "
        f"AND customer_state IS NOT NULL AND customer_city IS NOT NULL GROUP BY 1, 2 "
        f"HAVING count(*) >= 100 ORDER BY late_orders DESC, customer_state, customer_city LIMIT 15"),
    "payment_type_distribution": (
        f"SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS unique_orders, "
        f"sum(payment_value)::DECIMAL(18,2) AS total_payment_value, "
        f"{mean_money('payment_value')} AS avg_payment_value FROM order_payments GROUP BY 1"),
    # revenue
    "revenue_overview": (
        f"{M}\nSELECT count(*) AS total_orders, count(total_payment_value) AS paid_orders, "
        f"sum(total_payment_value)::DECIMAL(18,2) AS total_revenue, "
        f"{mean_money('total_payment_value')} AS avg_order_value, "
        f"min(total_payment_value) AS min_order_value, max(total_payment_value) AS max_order_value "
        f"FROM orders_master"),
    "revenue_by_status": (
        f"{M}\nSELECT order_status, count(*) AS total_orders, count(total_payment_value) AS "
        f"paid_orders, sum(total_payment_value)::DECIMAL(18,2) AS total_revenue, "
        f"{mean_money('total_payment_value')} AS avg_order_value FROM orders_master GROUP BY 1"),
    "delivered_paid_revenue": (
        f"{M}\nSELECT count(*) AS delivered_orders, sum(total_payment_value)::DECIMAL(18,2) AS "
        f"delivered_payment_value, {mean_money('total_payment_value')} AS "
        f"avg_delivered_order_value, min(total_payment_value) AS min_delivered_order_value, "
        f"max(total_payment_value) AS max_delivered_order_value FROM orders_master "
        f"WHERE order_status = 'delivered' AND total_payment_value IS NOT NULL"),
    "monthly_revenue": (
        f"{M}\nSELECT purchase_year, purchase_month, count(*) AS total_orders, count(*) AS "
        f"paid_orders, sum(total_payment_value)::DECIMAL(18,2) AS total_payment_value, "
        f"{mean_money('total_payment_value')} AS avg_order_value FROM orders_master "
        f"WHERE total_payment_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 100"),
    "top_revenue_months": (
        f"{M}\nSELECT purchase_year, purchase_month, {PAID_AGGS} FROM orders_master "
        f"WHERE total_payment_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 100 "
        f"ORDER BY total_payment_value DESC, purchase_year, purchase_month LIMIT 10"),
    "revenue_by_state": (
        f"{M}\nSELECT customer_state, {PAID_AGGS}, {mean_2dp('avg_review_score')} AS "
        f"avg_review_score FROM orders_master WHERE total_payment_value IS NOT NULL GROUP BY 1"),
    "state_order_value_paid": (
        f"{M}\nSELECT customer_state, {PAID_AGGS}, {mean_2dp('avg_review_score')} AS "
        f"avg_review_score FROM orders_master WHERE total_payment_value IS NOT NULL "
        f"AND customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 100"),
    "revenue_by_review_group": (
        f"{M}\nSELECT review_group, {PAID_AGGS}, {mean_2dp('avg_review_score')} AS "
        f"avg_review_score FROM orders_master WHERE total_payment_value IS NOT NULL GROUP BY 1"),
    "revenue_by_delivery_outcome": (
        f"{M}\nSELECT {STATUS} AS delivery_status, {PAID_AGGS}, {mean_2dp('avg_review_score')} "
        f"AS avg_review_score FROM {DLV} AND total_payment_value IS NOT NULL GROUP BY 1"),
    "revenue_kpis": (
        f"{M}\nSELECT count(*) AS total_orders, count(total_payment_value) AS paid_orders, "
        f"sum(total_payment_value)::DECIMAL(18,2) AS total_payment_value, "
        f"{mean_money('total_payment_value')} AS avg_order_value, "
        f"coalesce(sum(total_payment_value) FILTER (WHERE order_status = 'delivered'), 0)"
        f"::DECIMAL(18,2) AS delivered_payment_value, "
        f"{mean_money(DELIVERED_VALUE)} "
        f"AS avg_delivered_order_value, {mean_2dp('avg_review_score')} AS avg_review_score "
        f"FROM orders_master"),
    "category_performance": f"{CATEGORY}\nSELECT {CAT_COLS} FROM cat WHERE total_orders >= 100",
    "top_categories_by_revenue": (f"{CATEGORY}\nSELECT * FROM cat ORDER BY total_item_revenue "
                                  f"DESC, product_category NULLS LAST LIMIT 15"),
    "lowest_scored_categories": (
        f"{CATEGORY}\nSELECT {CAT_COLS} FROM cat WHERE total_orders >= 100 ORDER BY "
        f"avg_review_score NULLS FIRST, total_item_revenue DESC, product_category NULLS FIRST "
        f"LIMIT 15"),
    "highest_scored_categories": (
        f"{CATEGORY}\nSELECT {CAT_COLS} FROM cat WHERE total_orders >= 100 ORDER BY "
        f"avg_review_score DESC NULLS LAST, total_item_revenue DESC, product_category NULLS FIRST "
        f"LIMIT 15"),
    # sellers
    "seller_risk_table": (f"{SELLER_BASE}\nSELECT * FROM risk ORDER BY total_item_revenue DESC, "
                          f"seller_id"),
    "top_risky_sellers": (f"{SELLER_BASE}\nSELECT * FROM risk ORDER BY total_item_revenue DESC, "
                          f"seller_id LIMIT 5"),
    "seller_late_rates": (
        f"{SELLER_BASE}\nSELECT sd.seller_id, s.seller_city, s.seller_state, delivered_orders, "
        f"late_orders, late_order_rate, total_item_revenue, avg_review_score FROM sd "
        f"LEFT JOIN sellers s ON sd.seller_id = s.seller_id "
        f"ORDER BY late_order_rate DESC, late_orders DESC, sd.seller_id LIMIT 15"),
    "state_route_late_rates": (
        f"{M},\nroutes AS (SELECT DISTINCT ol.order_id, s.seller_state FROM ol "
        f"JOIN sellers s ON ol.seller_id = s.seller_id WHERE s.seller_state IS NOT NULL)\n"
        f"SELECT r.seller_state, m.customer_state, {LATE_METRICS} FROM routes r "
        f"JOIN orders_master m ON r.order_id = m.order_id "
        f"WHERE m.order_status = 'delivered' AND m.order_delivered_customer_date IS NOT NULL "
        f"AND m.customer_state IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 100 "
        f"ORDER BY late_order_rate DESC, delivered_orders DESC, 1, 2"),
    "top_sellers_by_revenue": (f"{SELLER_LINES}\nSELECT * FROM sl WHERE total_orders >= 50 "
                               f"ORDER BY total_item_revenue DESC, seller_id LIMIT 15"),
    "lowest_scored_sellers": (
        f"{SELLER_LINES}\nSELECT sl.seller_id, s.seller_city, s.seller_state, item_rows, "
        f"total_orders, total_item_revenue, avg_review_score FROM sl LEFT JOIN sellers s "
        f"ON sl.seller_id = s.seller_id WHERE total_orders >= 50 ORDER BY avg_review_score "
        f"NULLS FIRST, total_item_revenue DESC, sl.seller_id LIMIT 15"),
    "seller_category_revenue": (f"{SELLER_CATEGORY}\nSELECT * FROM sc ORDER BY "
                                f"total_item_revenue DESC, {SC_KEYS} LIMIT 20"),
    "seller_category_low_scores": (f"{SELLER_CATEGORY}\nSELECT * FROM sc ORDER BY "
                                   f"avg_review_score NULLS FIRST, total_item_revenue DESC, "
                                   f"{SC_KEYS} LIMIT 20"),
    "marketplace_kpis": (
        f"{LINES}\nSELECT count(DISTINCT seller_id) AS active_sellers, count(DISTINCT product_id) "
        f"AS products_sold, count(DISTINCT category_name_clean) AS product_categories, "
        f"count(DISTINCT order_id) AS orders_with_items, sum(price)::DECIMAL(18,2) AS "
        f"total_item_price, sum(freight_value)::DECIMAL(18,2) AS total_freight_value, "
        f"sum(price + freight_value)::DECIMAL(18,2) AS total_item_revenue, "
        f"{mean_2dp('avg_review_score')} AS avg_review_score FROM lf"),
}

ANALYSIS_SQL.update({
    "clean_order_reviews": (f"{M}\nSELECT order_id, avg_review_score, review_count, "
                            f"first_review_date, last_review_answer_date FROM rv"),
    "clean_order_payments": f"{M}\nSELECT * FROM pm",
    "clean_product_categories": f"{M}\nSELECT * FROM pc",
    "clean_order_items": f"{M}\nSELECT * FROM it",
    "monthly_value_millions": (
        f"SELECT (year_month || '-01')::DATE AS month_start, year_month, total_orders, "
        f"(total_payment_value * 0.000001::DECIMAL(7,6))::VARCHAR::DOUBLE AS payment_value_millions, "
        f"avg_review_score FROM ({TREND}) ORDER BY month_start"),
    "top_categories_millions": (
        f"{CATEGORY}\nSELECT product_category, total_orders, "
        f"(total_item_revenue * 0.000001::DECIMAL(7,6))::VARCHAR::DOUBLE AS revenue_millions, "
        f"avg_review_score FROM cat WHERE total_orders >= 100 ORDER BY total_item_revenue DESC, "
        f"product_category NULLS LAST LIMIT 10"),
    "category_revenue_vs_score": (
        f"{CATEGORY}\nSELECT {CAT_COLS}, coalesce(product_category IN ('health_beauty', "
        f"'watches_gifts', 'bed_bath_table', 'sports_leisure', 'computers_accessories', "
        f"'office_furniture'), false) AS is_focus FROM cat WHERE total_orders >= 500"),
    "clean_view_checks": (
        f"{M}\nSELECT 'clean_order_reviews' AS view_name, count(*) AS row_count, "
        f"count(DISTINCT order_id) AS distinct_keys, NULL::DECIMAL(18,2) AS control_total, "
        f"{mean_2dp('avg_review_score')} AS mean_score FROM rv UNION ALL "
        f"SELECT 'clean_order_payments', count(*), count(DISTINCT order_id), "
        f"sum(total_payment_value)::DECIMAL(18,2), NULL FROM pm UNION ALL "
        f"SELECT 'clean_product_categories', count(*), count(DISTINCT product_id), "
        f"(count(*) - count(category_name_clean))::DECIMAL(18,2), NULL FROM pc UNION ALL "
        f"SELECT 'clean_order_items', count(*), count(DISTINCT order_id), "
        f"sum(total_item_price)::DECIMAL(18,2), NULL FROM it UNION ALL "
        f"SELECT 'orders_master', count(*), count(DISTINCT order_id), "
        f"sum(total_payment_value)::DECIMAL(18,2), {mean_2dp('avg_review_score')} "
        f"FROM orders_master"),
})

# Results whose rows come in a defined order (top-k lists and sorted trends).
ORDERED = {"worst_late_months", "top_states_by_late_orders", "top_cities_by_late_orders",
           "late_order_cities", "delay_severity", "monthly_revenue_trend", "top_states_by_late_rate",
           "city_delivery_risk", "top_revenue_months", "top_categories_by_revenue",
           "lowest_scored_categories", "highest_scored_categories", "seller_risk_table",
           "top_risky_sellers", "seller_late_rates", "top_sellers_by_revenue",
           "state_route_late_rates",
           "lowest_scored_sellers", "seller_category_revenue", "seller_category_low_scores",
           "monthly_value_millions", "top_categories_millions"}

