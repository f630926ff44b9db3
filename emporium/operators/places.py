"""Where customers and sellers are, from the points recorded for their postcodes."""

from __future__ import annotations

import unicodedata
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.functions.exact import mean2_hundredths, mean2_money, pct2
from emporium.operators.common import count_where, delivered_dated, is_late

EARTH_RADIUS_KM = 6371.0


class Box(NamedTuple):
    """Edges of a country, in degrees; points on them are inside."""
    south: float = -33.75
    north: float = 5.27
    west: float = -73.99
    east: float = -34.79

    def holds(self, lat: str = "geolocation_lat", lng: str = "geolocation_lng") -> Column:
        """False for missing coordinates and those that are not numbers, too."""
        return F.coalesce(F.col(lat).between(self.south, self.north) & F.col(lng).between(self.west, self.east), F.lit(False))


def postcode_places(geo_points: DataFrame, box: Box = Box()) -> DataFrame:
    """``zip``, ``lat`` and ``lng``: the mean of each postcode prefix's points within the
    box, exact repeats counted once."""
    return (geo_points.filter(box.holds()).distinct().groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")))


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    chord = (F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def delivery_distance_effect(mp, box: Box = Box(), step_km: int = 250) -> DataFrame:
    """Lateness, delivery time, freight and score of deliveries by how far the seller is
    from the customer, in steps of ``step_km``.

    A delivery is an order's lines of one seller.  Where either place is unknown, the
    distance is null; these deliveries form a row of their own."""
    places = postcode_places(mp.geo_points, box)
    customers = mp.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip")).join(places, "zip", "left")
    sellers = mp.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).join(places, "zip", "left")
    orders = (delivered_dated(mp.master).select("order_id", "customer_id", "is_late", "delivery_days", "avg_review_score")
              .join(customers.select("customer_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")), "customer_id", "left"))
    deliveries = (mp.unique_lines.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
                  .join(orders, "order_id")
                  .join(sellers.select("seller_id", "lat", "lng"), "seller_id", "left"))
    km = distance_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))
    return deliveries.groupBy((F.floor(km / step_km) * step_km).cast("int").alias("distance_from_km")).agg(
        F.count("*").alias("deliveries"), count_where(is_late()).alias("late_deliveries"),
        pct2(count_where(is_late()), F.count("*")).alias("late_rate"),
        mean2_hundredths("delivery_days").alias("avg_delivery_days"), mean2_money("freight").alias("avg_freight"),
        mean2_hundredths("avg_review_score").alias("avg_review_score"))


def geo_point_quality(mp, box: Box = Box()) -> DataFrame:
    """Postcode prefixes with points outside the country, and how many orders come from
    customers there.

    Points equal in all columns count once.  ``order_share`` is in percent of all orders."""
    points = (mp.geo_points.distinct().groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
              .agg(F.count("*").alias("points"), count_where(~box.holds()).alias("outside_points")).filter("outside_points > 0"))
    orders = mp.orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    served = (orders.join(mp.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")), "customer_id")
              .groupBy("zip_code_prefix").agg(F.count("*").alias("orders")))
    total = orders.agg(F.count("*").alias("total"))
    found = points.join(served, "zip_code_prefix", "left").join(F.broadcast(total)).withColumn("orders", F.coalesce("orders", F.lit(0)))
    return found.select("zip_code_prefix", "points", "outside_points", "orders",
                        F.when(F.col("total") > 0, 100 * F.col("orders") / F.col("total")).otherwise(0.0).alias("order_share"))


GEO_POINT_QUALITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM geo_points),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
s AS (SELECT customer_zip_code_prefix AS z, count(*) AS n FROM o JOIN shop_customers USING (customer_id) GROUP BY 1)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       count(*) FILTER (NOT (geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79)) AS outside_points,
       coalesce(any_value(n), 0) AS orders, 100 * coalesce(any_value(n), 0) / (SELECT count(*) FROM o) AS order_share
FROM p LEFT JOIN s ON z = geolocation_zip_code_prefix GROUP BY 1 HAVING outside_points > 0"""


def _distance_sql() -> str:
    from emporium.functions.sqltext import mean_2dp, mean_money, pct2 as pct
    from emporium.operators.master import ORDERS_MASTER_CTE
    return f"""{ORDERS_MASTER_CTE},
g AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
      FROM (SELECT DISTINCT * FROM geo_points)
      WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79 GROUP BY 1),
d AS (SELECT order_id, seller_id, sum(freight_value) AS freight FROM ol GROUP BY 1, 2),
k AS (SELECT m.*, freight, (250 * floor(6371 * acos(CASE WHEN a.lat = b.lat AND a.lng = b.lng THEN 1 ELSE
             sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng)) END) / 250))::INTEGER AS distance_from_km
      FROM d JOIN orders_master m USING (order_id) LEFT JOIN shop_customers c USING (customer_id)
      LEFT JOIN sellers s USING (seller_id) LEFT JOIN g a ON a.z = seller_zip_code_prefix
      LEFT JOIN g b ON b.z = customer_zip_code_prefix
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT distance_from_km, count(*) AS deliveries, sum(is_late)::BIGINT AS late_deliveries,
       {pct('sum(is_late)', 'count(*)')} AS late_rate, {mean_2dp('delivery_days')} AS avg_delivery_days,
       {mean_money('freight')} AS avg_freight, {mean_2dp('avg_review_score')} AS avg_review_score
FROM k GROUP BY 1"""


DELIVERY_DISTANCE_SQL = _distance_sql()


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Names with each accented letter split into letter and accent."""
    return names.map(lambda name: unicodedata.normalize("NFD", name), na_action="ignore")


def city_spellings(mp) -> DataFrame:
    """Every spelling of a city in the tables of customers, sellers and postcode points, with
    its rows and the city's most frequent spelling.

    Spellings mean the same city if they agree but for case, accents and white space, and
    their states are equal.  Rows are counted per spelling first; only distinct ones are
    compared."""
    rows = reduce(DataFrame.unionByName, [
        table.select(F.col(f"{kind}_state").alias("state"), F.col(f"{kind}_city").alias("city"))
        for table, kind in ((mp.customers, "customer"), (mp.sellers, "seller"), (mp.geo_points, "geolocation"))])
    tidy = F.trim(F.regexp_replace("city", r"\p{IsWhite_Space}+", " "))
    names = (rows.filter("city is not null").groupBy("state", "city").agg(F.count("*").alias("row_count")).withColumn("tidy", tidy)
             .withColumn("place", F.struct("state", F.lower(F.regexp_replace(_decomposed("tidy"), r"\p{M}+", "")).alias("name"))))
    usual = (names.groupBy("place", "tidy").agg(F.sum("row_count").alias("n")).groupBy("place")
             .agg(F.min(F.struct((-F.col("n")).alias("n"), "tidy"))["tidy"].alias("standard_city")))
    return names.join(usual, "place").select("state", "city", "row_count", "standard_city")
