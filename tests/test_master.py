from pyspark.sql import functions as F

from emporium.operators.master import MASTER_COLUMNS, ORDERS_MASTER_SQL
from tests.oracle import assert_same, duck


def test_master_matches_statement(mp001, sf001):
    master = mp001.master
    assert master.columns == MASTER_COLUMNS
    assert_same(master, duck(sf001), ORDERS_MASTER_SQL)


def test_master_one_row_per_order(mp001):
    m = mp001.master
    assert m.count() == mp001.orders.select("order_id").distinct().count()
    assert m.groupBy("order_id").count().filter(F.col("count") > 1).count() == 0
