"""Repurchases, city spellings, open orders and payments on hand-made tables.  All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from emporium.operators import customers, orders, places, risk
from emporium.plans import runs
from emporium.sources.schemas import RAW_SCHEMAS
from tests.fixtures import T0, line, marketplace, money, order, payment, product, review, ts
from tests.oracle import assert_same, duck


def row(table, **values):
    """A row of ``table`` with null in all other columns."""
    return tuple(values.get(name) for name in RAW_SCHEMAS[table].fieldNames())


def person(customer_id, unique_id, city=None, state=None):
    return row("shop_customers", customer_id=customer_id, customer_unique_id=unique_id, customer_city=city, customer_state=state)


def test_open_orders_by_day(spark):
    def bought(order_id, status, approved, handed, delivered, promised=10):
        at = [None if x is None else ts(x) for x in (approved, handed, delivered, promised)]
        return (order_id, "c", status, T0, *at)
    rows = [bought("a", "delivered", 1, 2, 4, 2), bought("a", "delivered", 1, 2, 4, 2), bought("b", "shipped", None, 3, None),
            bought("c", "canceled", 0, 0, None), bought("d", "delivered", 0, 0, None), bought("e", "created", None, None, None, None),
            bought("f", "delivered", 0, 0, 0), ("g", "c", "created", ts(5), None, None, None, None)]
    got = {r.day: tuple(r[1:]) for r in orders.daily_open_orders(marketplace(spark, shop_orders=rows)).collect()}
    want = [(3, 3, 0, 0, 0), (3, 2, 1, 0, 0), (3, 2, 0, 1, 1), (3, 1, 0, 2, 1), (2, 1, 0, 1, 0), (3, 2, 0, 1, 0)]
    assert got == {T0.date() + dt.timedelta(days=i): w for i, w in enumerate(want)}
    assert orders.daily_open_orders(marketplace(spark)).count() == 0


def test_payments_that_differ(spark):
    mp = marketplace(spark, shop_orders=[order("a"), order("b"), order("b")], order_lines=[line("a", 1, "p"), line("a", 1, "p"), line("b", 1, "p"), line("c", 1, "p")],
                     order_payments=[payment("a", 1, 5), payment("a", 2, 6), payment("b", 1, 11.01, installments=3), payment("d", 1, 2)])
    assert {r.order_id: tuple(r[1:]) for r in orders.payment_reconciliation(mp).collect()} == {
        "b": ("delivered", money(11), money(11.01), money(0.01), 3), "c": (None, money(11), None, money(-11), None),
        "d": (None, None, money(2), money(2), 1)}


def test_repurchases(spark):
    def bought(order_id, day, delivered, customer, seconds=0):
        return order(order_id, purchase=ts(day, seconds=seconds), delivered=None if delivered is None else ts(delivered), customer_id=customer)
    rows = [bought("a", 0, 5, "c1"), bought("b", 185, None, "c2"),  # on the last day that counts
            bought("c", 0, 5, "c3"), bought("d", 185, None, "c4", seconds=1),  # a second later
            bought("e", 0, 20, "c5"), bought("f", 20, None, "c6"),  # not after the delivery
            bought("g", 7, 6, "c7"), bought("h", 300, 301, "c8")]
    mp = marketplace(spark, shop_orders=rows + rows[:2], shop_customers=[person(f"c{i}", f"u{(i + 1) // 2}") for i in range(1, 7)] + [person("c7", "u7"), person("c8", "u8")])
    assert sorted(map(tuple, customers.repurchase_after_delivery(mp).collect())) == [
        ("Late", "No Review", 1, 0, 0.0), ("On Time", "No Review", 3, 1, 33.33)]


def test_products_of_the_same_buyers(spark):
    mp = marketplace(spark, shop_orders=[order(o, customer_id=c) for o, c in (("a", "c1"), ("b", "c2"), ("c", "c3"), ("d", "lost"))],
                     shop_customers=[person("c1", "u1"), person("c2", "u1"), person("c3", "u2")],
                     order_lines=[line("a", 1, "x"), line("a", 2, "x"), line("b", 1, "y"), line("c", 1, "y"), line("d", 1, "x"), line("none", 1, "x")])
    assert list(map(tuple, customers.also_bought(mp).collect())) == [("x", "y", 1, 1, 2, 1.0)]


def test_spellings_of_a_city(spark):
    cities = [("SP", " MORÇÃO  do Lar"), ("SP", "morcao do lar"), ("SP", "morcao do lar"), ("SP", "morcao-do-lar"), ("RJ", "Morcao do Lar"),
              (None, "évora"), (None, "évora"), ("SP", None)]
    mp = marketplace(spark, shop_customers=[person(f"c{i}", "u", city, state) for i, (state, city) in enumerate(cities)],
                     sellers=[row("sellers", seller_id="s", seller_city="morcao-do-lar", seller_state="SP")])
    assert {(r.state, r.city): (r.row_count, r.standard_city) for r in places.city_spellings(mp).collect()} == {
        ("SP", " MORÇÃO  do Lar"): (1, "morcao do lar"), ("SP", "morcao do lar"): (2, "morcao do lar"), ("SP", "morcao-do-lar"): (2, "morcao-do-lar"),
        ("RJ", "Morcao do Lar"): (1, "Morcao do Lar"), (None, "évora"): (1, "évora"), (None, "évora"): (1, "évora")}


def test_risk_counts_an_order_once_for_an_item(spark):
    mp = marketplace(spark, shop_orders=[order("a", delivered=ts(20)), order("b", delivered=ts(5)), order("c", delivered=ts(5)), order("d", "shipped")],
                     products=[product("p", "brinquedos")], category_names=[("brinquedos", "toys")], order_reviews=[review("a", 1), review("b", 1), review("c", 5)],
                     order_lines=[line("a", 1, "p"), line("a", 2, "p"), line("a", 2, "p"), line("b", 1, "q"), line("c", 1, "q", "s2"), line("d", 1, "p")])
    got = {(r.page, r.item): tuple(r[2:]) for r in risk.risk_items(mp).collect()}
    third = 1 / 3
    p = (1, 1, third, 1, 1, 1.0, money(22))
    assert got == {("seller", "s1"): (2, 1, 2 * third, 2, 2, 1.5, money(33)), ("seller", "s2"): (1, 0, third, 1, 0, 0.5, money(11)),
                   ("product", "p"): p, ("category", "toys"): p, ("product", "q"): (2, 0, 2 * third, 2, 1, 1.0, money(22))}


def test_risk_pages_match_statement_and_replace_earlier_ones(spark, sf001, tmp_path):
    sums = ["expected_late", "expected_low"]  # the order of summing shows in their last digits
    for _ in range(2):
        items = runs.risk_pages(spark, sf001, str(tmp_path))
    rounded = ", ".join(f"round({c}, 6) AS {c}" for c in sums)
    assert_same(items.withColumns({c: F.round(c, 6) for c in sums}), duck(sf001), f"SELECT * REPLACE ({rounded}) FROM ({risk.RISK_PAGES_SQL})")
    written = sum(spark.read.option("header", True).csv(str(tmp_path / page)).count() for page in risk.PAGES)
    assert written == items.count()
