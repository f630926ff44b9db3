"""Delivery times forecast at purchase."""

import datetime as dt
import os

from pyspark.sql import functions as F

from emporium import Marketplace
from emporium.models.delivery_time import delivery_time_forecast
from emporium.models.preshipment import CUTOFF
from tests.fixtures import marketplace, order


def test_promises_hold_and_are_tighter(spark, data_root):
    mp = Marketplace.open(spark, os.path.join(data_root, "sf0.1"))
    found = delivery_time_forecast(mp).join(mp.master.select("order_id", "estimated_delivery_days"), "order_id").filter("delivery_days is not null")
    n, held, promised, estimated, error, old_error = found.agg(
        F.count("*"), F.avg((F.col("delivery_days") <= F.col("promised_days")).cast("int")), F.avg("promised_days"), F.avg("estimated_delivery_days"),
        F.avg(F.abs(F.col("expected_days") - F.col("delivery_days"))), F.avg(F.abs(F.col("estimated_delivery_days") - F.col("delivery_days")))).first()
    assert n >= 5000 and 0.85 <= held <= 0.95 and promised < estimated and error < old_error, (n, held, promised, estimated, error, old_error)


def test_outcome_of_an_order_does_not_change_its_forecast(spark, sf0001):
    mp = Marketplace.open(spark, sf0001)
    before = {r.order_id: r for r in delivery_time_forecast(mp, trees=5).collect()}
    later = F.col("order_purchase_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz")
    assert len(before) == mp.orders.filter(later).select("order_id").distinct().count()
    chosen, early = F.col("order_id") == min(before), F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")
    dates = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    changed = mp.orders.withColumns({**{c: F.when(chosen, early).otherwise(F.col(c)) for c in dates},
                                     "order_status": F.when(chosen, "lost").otherwise(F.col("order_status"))})
    reviews = mp.reviews.filter(~chosen)
    after = {r.order_id: r for r in delivery_time_forecast(mp.replace(shop_orders=changed, order_reviews=reviews), trees=5).collect()}
    own = min(before)
    assert after[own].delivery_days != before[own].delivery_days
    assert (after[own].expected_days, after[own].promised_days) == (before[own].expected_days, before[own].promised_days)


def test_without_deliveries_to_learn_from(spark):
    mp = marketplace(spark, shop_orders=[order("a", purchase=CUTOFF)])
    assert list(map(tuple, delivery_time_forecast(mp).collect())) == [("a", None, 0.0, 0.0)]
