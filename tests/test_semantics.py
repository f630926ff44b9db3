"""Hand-computed cases for the rules of the clean summaries, master and analyses."""

from pyspark.sql import functions as F

from emporium.operators import dashboard, delivery, quality, revenue
from emporium.operators.delivery import delay_bucket_order
from emporium.operators.master import review_group
from tests.fixtures import line, marketplace, order, payment, product, review, ts


def test_review_hole_and_boundaries(spark):
    df = spark.createDataFrame([(2.0,), (2.5,), (3.0,), (3.01,), (None,)], "s double")
    got = [r[0] for r in df.select(review_group("s")).collect()]
    assert got == ["Low Review", "High Review", "Neutral Review", "High Review", "No Review"]


def test_scores_2_and_3_make_a_high_review(spark):
    mp = marketplace(spark, shop_orders=[order("o1", delivered=ts(days=5))],
                     order_reviews=[review("o1", 2), review("o1", 3)])
    row = mp.master.select("avg_review_score", "review_count", "review_group").first()
    assert tuple(row) == (2.5, 2, "High Review")


def test_minutes_late_is_late_with_zero_delay(spark):
    mp = marketplace(spark, shop_orders=[order("o1", delivered=ts(days=10, minutes=2))],
                     order_reviews=[review("o1", 4)])
    row = mp.master.select("is_late", "delay_days").first()
    assert tuple(row) == (1, 0.0)
    buckets = delivery.delay_severity(mp).collect()
    assert [(r.delay_sort_order, r.delay_bucket) for r in buckets] == \
        [(3, "Delivered On Estimated Date")]


def test_day_fraction(spark):
    mp = marketplace(spark, shop_orders=[order("o1", delivered=ts(days=1, hours=12))])
    assert mp.master.select("delivery_days").first()[0] == 1.5


def test_bucket_edges(spark):
    values = [-7.01, -7.0, -0.01, 0.0, 3.0, 3.01, 7.0, 7.01]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    assert [r[0] for r in df.select(delay_bucket_order("d")).collect()] == [1, 2, 2, 3, 4, 5, 5, 6]


def test_no_fan_out(spark):
    mp = marketplace(
        spark, shop_orders=[order("o1", delivered=ts(days=3)), order("o1", delivered=ts(days=3))],
        order_lines=[line("o1", 1, "p1"), line("o1", 2, "p2"), line("o1", 2, "p2")],
        order_payments=[payment("o1", 1, 10), payment("o1", 2, 5)],
        order_reviews=[review("o1", 5), review("o1", 4, review_id="x")])
    rows = mp.master.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (str(r.total_payment_value), r.payment_row_count, r.item_row_count,
            r.review_count) == ("15.00", 2, 2, 2)


def test_item_weighted_category_score(spark):
    mp = marketplace(
        spark, shop_orders=[order("o1"), order("o2")],
        order_lines=[line("o1", 1, "p1"), line("o1", 2, "p1"), line("o2", 1, "p1")],
        order_reviews=[review("o1", 5), review("o2", 2)],
        products=[product("p1", "cat_a")],
        category_names=[("cat_a", "Cat A")])
    row = revenue.category_metrics(mp).first()
    assert (row.product_category, row.avg_review_score, row.item_rows, row.total_orders) == \
        ("Cat A", 4.0, 3, 2)


def test_category_list_sorted_distinct_and_null(spark):
    mp = marketplace(
        spark, shop_orders=[order("o1"), order("o2")],
        order_lines=[line("o1", 1, "pb"), line("o1", 2, "pa"), line("o1", 3, "pb2"),
                     line("o1", 4, "pn"), line("o2", 1, "pn")],
        products=[product("pb", "b"), product("pa", "a"), product("pb2", "b"),
                  product("pn", "no_translation")],
        category_names=[("a", "a"), ("b", "b")])
    got = dict(mp.master.select("order_id", "product_categories").collect())
    assert got == {"o1": "a,b", "o2": None}


def test_category_labels(spark):
    mp = marketplace(spark, products=[product("p1", None), product("p2", "pc_gamer"),
                                      product("p3", "unmapped"), product("p4", "x")],
                     category_names=[("x", "X")])
    got = dict(mp.product_categories.select("product_id", "category_name_clean").collect())
    assert got == {"p1": "Unknown Category", "p2": "PC Gamer", "p3": None, "p4": "X"}


def test_zero_denominator_and_population_mismatch(spark):
    none = marketplace(spark, shop_orders=[order("o1", status="shipped")])
    assert dashboard.executive_summary(none).first().late_order_rate is None
    assert delivery.delivery_overview(none).first().late_order_rate is None
    mixed = marketplace(spark, shop_orders=[
        order("o1", delivered=ts(days=2)),
        order("o2", status="canceled", delivered=ts(days=20))])
    assert dashboard.executive_summary(mixed).first().late_order_rate == 100.0


def test_order_without_payment_listed_once(spark):
    mp = marketplace(spark, shop_orders=[order("o1"), order("o1"), order("o2")],
                     order_payments=[payment("o2", 1, 3)])
    assert [r.order_id for r in quality.dq_orders_without_payment(mp).collect()] == ["o1"]


def test_status_match_is_exact(spark):
    mp = marketplace(spark, shop_orders=[order("o1", status="Delivered"), order("o2")])
    row = dashboard.dashboard_headline_kpis(mp).first()
    assert (row.total_orders, row.delivered_orders, row.paid_orders,
            row.total_payment_value) == (2, 1, 0, None)
    share = dict(dashboard.order_status_distribution(mp)
                 .select("order_status", "percentage_of_orders").collect())
    assert share == {"Delivered": 50.0, "delivered": 50.0}


def test_window_share_within_status(spark):
    mp = marketplace(spark, shop_orders=[order(f"o{i}", delivered=ts(days=20 if i < 1 else 2))
                                         for i in range(3)],
                     order_reviews=[review("o0", 1), review("o1", 5), review("o2", 1)])
    got = {(r.delivery_status, r.review_group): r.percentage_within_delivery_status
           for r in delivery.review_group_by_delivery_status(mp).collect()}
    assert got == {("Late", "Low Review"): 100.0, ("On Time", "High Review"): 50.0,
                   ("On Time", "Low Review"): 50.0}


def test_top_k_ties_by_key(spark):
    mp = marketplace(spark, order_payments=[payment(o, 1, 1) for o in ("b", "a", "c")])
    got = [r.order_id for r in quality.dq_top_orders_by_payment_rows(mp, 2).collect()]
    assert got == ["a", "b"]


def test_payment_lookup_sorted(spark):
    mp = marketplace(spark, order_payments=[payment("o1", 2, 1), payment("o1", 1, 2),
                                            payment("o2", 1, 3)])
    rows = quality.dq_order_payment_lookup(mp, "o1").collect()
    assert [r.payment_sequential for r in rows] == [1, 2]
    assert quality.dq_order_payment_lookup(mp, "zz").count() == 0


def test_column_profile_lists_small_domains_and_sketches_large_ones(spark):
    import datetime as dt
    from decimal import Decimal

    from emporium.operators.profile import approx_column_cardinality, column_profile
    rows = []
    for i in range(40):
        rows.append((f"id{i:02d}", ["b", "a", None][i % 3], i, i * 0.5 if i != 3 else None,
                     dt.datetime(2018, 1, 1, 0, 0, i), Decimal(i)))
    rows.append(rows[0])  # a repeated row must not change distinct counts
    df = spark.createDataFrame(
        rows, "k string, status string, n int, x double, t timestamp, d decimal(10,2)")
    got = {r.column_name: r for r in column_profile(df).collect()}
    assert [r for r in got] == ["k", "status", "n", "x", "t", "d"]
    assert got["k"].value_range == "e.g. id00 (40 unique)"
    assert got["status"].value_range == "a, b"
    assert (got["status"].missing_count, got["status"].missing_pct) == (13, 31.71)
    assert got["n"].value_range == "0 to 39"
    assert got["x"].value_range == "0.0 to 19.5"
    assert got["x"].missing_count == 1
    assert got["t"].value_range == "2018-01-01 00:00:00 to 2018-01-01 00:00:39"
    assert got["d"].value_range == "0 to 39"
    card = {r.column_name: (r.distinct_values, r.null_count)
            for r in approx_column_cardinality(df).collect()}
    assert card["status"] == (2, 13) and card["x"][1] == 1
    assert abs(card["k"][0] - 40) <= 2


def test_profile_shows_plain_numbers(spark):
    from emporium.operators.profile import column_profile
    df = spark.createDataFrame([(0.85, 12345678.915, -0.5, 1e15), (13440.0, 0.25, 1e9 + 0.5, 2e15)], "a double, b double, c double, d double")
    assert [r.value_range for r in column_profile(df.withColumn("e", F.col("b").cast("decimal(18,2)"))).collect()] == [
        "0.85 to 13440.0", "0.25 to 12345678.92", "-0.5 to 1000000000.5", "1000000000000000 to 2000000000000000", "0.25 to 12345678.92"]


def test_route_counts_an_order_once_per_seller_state(spark):
    from emporium.operators.sellers import state_route_late_rates
    customers = [(f"co{i}", f"u{i}", "01000", "somewhere", "AA") for i in (1, 2)]
    sellers = [("s1", "02000", "x", "BB"), ("s2", "02000", "y", "BB"), ("s3", "03000", "z", "CC")]
    mp = marketplace(
        spark,
        shop_orders=[order("o1", delivered=ts(days=12)), order("o2", delivered=ts(days=5))],
        shop_customers=customers,
        sellers=sellers,
        # o1: two sellers of one state; o2: sellers of two states.
        order_lines=[line("o1", 1, "p1", "s1"), line("o1", 2, "p2", "s2"),
                     line("o2", 1, "p1", "s1"), line("o2", 2, "p3", "s3")],
        order_reviews=[review("o1", 1), review("o2", 5)])
    got = [tuple(r) for r in state_route_late_rates(mp, min_orders=1).collect()]
    assert got == [("BB", "AA", 2, 1, 50.0, 3.0), ("CC", "AA", 1, 0, 0.0, 5.0)]
