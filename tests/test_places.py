"""Records of sellers, places, segments and words on small made-up tables."""

import datetime as dt

import pytest

from emporium.operators import customers, history, places, sellers
from emporium.operators.places import EARTH_RADIUS_KM
from tests.fixtures import T0, line, marketplace, money, order, payment, review, ts


def person(customer_id, who, zip_code="01000"):
    return customer_id, who, zip_code, "city", "ST"


def point(zip_code, lat, lng, city="city"):
    return zip_code, float(lat), float(lng), city, "ST"


def test_only_what_is_dated_before_a_purchase_counts(spark):
    tables = dict(
        shop_orders=[order("a", purchase=ts(0), delivered=ts(5), estimated=ts(4)), order("b", purchase=ts(5), delivered=ts(7)),
                     order("c", purchase=ts(8), delivered=ts(9)), order("d", purchase=ts(8), status="canceled"), order("c", purchase=ts(8), delivered=ts(9))],
        order_lines=[line("a", 1, "p"), line("a", 2, "p"), line("a", 3, "p", "s2"), *[line(o, 1, "p") for o in "bcd"], line("lost", 1, "p")],
        order_reviews=[review("a", 1, answered=ts(6)), review("a", 4, answered=ts(6)), review("b", 5, answered=ts(8))])
    want = {("a", "s1"): (0, 0, 0, 0, None), ("a", "s2"): (0, 0, 0, 0, None), ("b", "s1"): (1, 0, 0, 0, None),
            ("c", "s1"): (2, 2, 1, 2, 2.5), ("d", "s1"): (2, 2, 1, 2, 2.5)}

    def found(mp):
        return {tuple(r[:2]): tuple(r[2:]) for r in history.seller_history_at_purchase(mp).collect()}

    assert found(marketplace(spark, **tables)) == want
    later = dict(tables, order_reviews=tables["order_reviews"] + [review("a", 1, answered=ts(8)), review("b", 1, answered=ts(30))],
                 shop_orders=tables["shop_orders"] + [order("e", purchase=ts(8), delivered=ts(8))],
                 order_lines=tables["order_lines"] + [line("e", 1, "p")])
    assert {k: v for k, v in found(marketplace(spark, **later)).items() if k in want} == want


def test_own_order_never_enters_a_record_from_purchase(spark):
    # Delivered and reviewed before it was bought, as bad extracts have it.
    mp = marketplace(spark, shop_orders=[order("a", purchase=ts(5), delivered=ts(1)), order("b", purchase=ts(6))],
                     order_lines=[line("a", 1, "p"), line("b", 1, "p")], order_reviews=[review("a", 3, answered=ts(2))])
    assert {r.order_id: tuple(r[2:]) for r in history.seller_record(mp, from_purchase=True).collect()} == {
        "a": (0, 0, 0, 0, 0), "b": (1, 1, 0, 1, 3)}


def test_distances(spark):
    quarter = EARTH_RADIUS_KM * 3.141592653589793 / 2
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (-10.0, -40.0, -10.0, -40.0), (0.0, 0.0, 90.0, 5.0), (None, 0.0, 0.0, 0.0),
                                (45.0, 0.0, -45.0, 180.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(places.distance_km(df.a, df.b, df.c, df.d)).collect()]
    assert got == [pytest.approx(quarter), 0.0, pytest.approx(quarter), None, pytest.approx(2 * quarter)]


def test_deliveries_by_distance(spark):
    mp = marketplace(
        spark, shop_orders=[order("near", delivered=ts(2)), order("far", delivered=ts(12)), order("lost", delivered=ts(3)), order("open")],
        shop_customers=[person("cnear", "u1", "1"), person("cfar", "u2", "2"), person("copen", "u3", "1")],
        sellers=[("s1", "1", "city", "ST")],
        geo_points=[point("1", -10, -50), point("1", -10, -50), point("1", -12, -50), point("1", 40, -50), point("2", -11, -40)],
        order_lines=[line("near", 1, "p", freight=2), line("near", 2, "p", freight=3), line("near", 2, "p", freight=3),
                     line("far", 1, "p"), line("lost", 1, "p"), line("open", 1, "p")],
        order_reviews=[review("far", 2)])
    # The postcodes lie at the same latitude, -11, and 10 degrees apart: some 1092 km.
    assert {r[0]: tuple(r[1:]) for r in places.delivery_distance_effect(mp).collect()} == {
        0: (1, 0, 0.0, 2.0, 5.0, None), 1000: (1, 1, 100.0, 12.0, 1.0, 2.0), None: (1, 0, 0.0, 3.0, 1.0, None)}


def test_points_on_and_beyond_each_edge(spark):
    south, north, west, east = places.Box()
    inside = [(south, west), (north, east), (0, -50)]
    outside = [(south - 0.01, -50), (north + 0.01, -50), (0, west - 0.01), (0, east + 0.01), (float("nan"), -50)]
    mp = marketplace(spark, geo_points=[point("in", *p) for p in inside] + [point("out", *p) for p in inside + outside + outside] + [point("none", 50, 0)],
                     shop_customers=[person("co1", "u", "out"), person("co2", "u", "in")],
                     shop_orders=[order("o1"), order("o1"), order("o2"), order("o3"), order("o4")])
    assert sorted(map(tuple, places.geo_point_quality(mp).collect())) == [("none", 1, 1, 0, 0.0), ("out", 8, 5, 1, 25.0)]


def test_segments(spark):
    orders = [order(f"o{i}", purchase=ts(i // 2)) for i in range(10)]
    people = [person(f"co{i}", f"u{i}") for i in range(9)] + [person("co9", "u0")]
    paid = [payment(f"o{i}", 1, i) for i in range(1, 10)]
    got = {}
    for factor in (1, 2):
        mp = marketplace(spark, shop_orders=orders + orders[:3] + [order("ox", customer_id="nobody")], shop_customers=people,
                         order_payments=[(*p[:4], p[4] * factor) for p in paid])
        got[factor] = {r.customer_unique_id: r for r in customers.customer_segments(mp).collect()}
    assert {k: r.segment for k, r in got[1].items()} == {k: r.segment for k, r in got[2].items()}
    first = got[1]["u0"]
    assert (first.orders, first.last_purchase, first.total_spent) == (2, T0 + dt.timedelta(days=4), money(9))
    for column, score in ((1, "frequency_score"), (2, "recency_score"), (3, "monetary_score")):
        values = [r[column] for r in got[1].values()]
        assert all(r[score] == 1 + 5 * sum(v < r[column] for v in values) // 9 for r in got[1].values())


def test_words_of_reviews(spark):
    texts = [(1, "NÃO", "não chegou\r\nnao 2x"), (5, None, "Chegou! 😀 chegou"), (2, "a-b", None), (5, " ", "123"), (1, None, None), (4, "é", "fim")]
    mp = marketplace(spark, order_reviews=[(f"r{i}", "o", s, t, m, T0, T0) for i, (s, t, m) in enumerate(texts)])
    got = {r.word: tuple(r[1:]) for r in customers.low_review_words(mp).collect()}
    assert got == {"não": (1, 1, 1.0, 2.0), "nao": (1, 1, 1.0, 2.0), "x": (1, 1, 1.0, 2.0), "chegou": (2, 1, 0.5, 1.0),
                   "a": (1, 1, 1.0, 2.0), "b": (1, 1, 1.0, 2.0), "é": (1, 0, 0.0, 0.0), "fim": (1, 0, 0.0, 0.0)}


def test_causes_of_late_orders(spark):
    def handed(order_id, carrier, delivered):
        row = list(order(order_id, delivered=delivered))
        row[5] = carrier
        return tuple(row)
    mp = marketplace(
        spark, order_lines=[line(o, 1, "p") for o in "abcd"],  # the deadline is T0
        shop_orders=[handed("a", ts(0), ts(20)), handed("b", ts(0, seconds=1), ts(20)), handed("c", None, ts(20)), handed("d", ts(1), ts(2))],
        order_reviews=[review("a", 1), review("b", 2)])
    assert [tuple(r) for r in sellers.seller_late_causes(mp).collect()] == [("s1", 4, 2, 66.67, 3, 1, 1, 1.5)]
