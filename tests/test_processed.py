"""Files that give back what was written, datasets read from them, and orphan rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium import Marketplace
from emporium.plans import processed, runs
from emporium.sources.raw import SchemaMismatch
from emporium.sources.textfiles import read_text_files, write_text_files
from tests.fixtures import line, marketplace, order, payment, product, review
from tests.test_runs import rows

SCHEMA = "`a text` string, n int, x double, t timestamp_ntz, d decimal(18,2), b string"
# Made-up texts that plain CSV would change.
TEXTS = [None, "", "07", " both ", "\t", 'quo"te', '"', '""', "a,b", "x\ny", "x\r\ny", "\r", "\\", "\\n", "\\\n", "\\\\n\\", r"\N", "null", "né 😀", "#", "'"]


def test_every_value_comes_back(spark, tmp_path):
    t = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    table = [(a, 1, -0.1 + 0.3, t, Decimal("0.10"), b) for a in TEXTS for b in TEXTS] + [(None,) * 6]
    df = spark.createDataFrame(table, SCHEMA).repartition(4)
    for _ in range(2):  # the second time in place of the first
        write_text_files(df, str(tmp_path / "t"))
    assert sorted(map(repr, read_text_files(spark, str(tmp_path / "t"), df.schema).collect())) == sorted(map(repr, df.collect()))
    write_text_files(df.filter("n > 1"), str(tmp_path / "none"))
    assert read_text_files(spark, str(tmp_path / "none"), df.schema).collect() == []


def test_columns_are_matched_by_name_or_refused(spark, tmp_path):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    write_text_files(df.select("b", "a"), str(tmp_path / "t"))
    assert read_text_files(spark, str(tmp_path / "t"), df.schema).collect() == df.collect()
    for other in ("a string", "a string, b string, c string", "a string, c string"):
        with pytest.raises(SchemaMismatch):
            read_text_files(spark, str(tmp_path / "t"), StructType.fromDDL(other))
    write_text_files(df, str(tmp_path / "other"))  # files of one folder that disagree
    next((tmp_path / "other").glob("part*")).rename(tmp_path / "t" / "part-other.csv")
    with pytest.raises(Exception, match="header"):
        read_text_files(spark, str(tmp_path / "t"), df.schema).collect()


def test_datasets_are_read_as_computed(spark, sf0001, tmp_path):
    facts = processed.processed_data_load(spark, sf0001, str(tmp_path)).collect()
    mp = Marketplace.open(spark, sf0001)
    for name, dataset in processed.DATASETS.items():
        want, got = dataset(mp), processed.read_dataset(spark, str(tmp_path), name)
        assert got.dtypes == want.dtypes and rows(got) == rows(want)
        assert [(r.column_name, r.data_type) for r in facts if r.dataset == name] == want.dtypes
    master = {r.column_name: r[3:] for r in facts if r.dataset == "orders_master"}
    for c in ("order_id", "customer_city", "delay_days", "order_approved_at", "total_payment_value"):
        assert master[c] == tuple(mp.master.agg(F.count("*"), F.count("*") - F.count(c), F.count_distinct(c)).first())


def test_orphans_are_set_aside(spark, monkeypatch, tmp_path):
    mp = marketplace(
        spark, shop_orders=[order("o1"), order("o1"), order("o2", customer_id="c1")], shop_customers=[("c1", "u1", "01000", "x", "ST")],
        order_lines=[line("o1", 1, "p1"), line("gone", 1, "P1"), line("gone", 1, "P1")], order_payments=[payment("o1", 1, 2)],
        order_reviews=[review("o3", 1)], products=[product("p1", None)], sellers=[("s1", "1000", "x", "ST")],
        geo_points=[("01000", 0.0, 0.0, "x", "ST")] * 2)
    monkeypatch.setattr(runs.Marketplace, "open", lambda *_: mp)
    for _ in range(2):
        counts = {r.reference: tuple(r[1:]) for r in runs.orphan_rows(spark, "any", str(tmp_path)).collect()}
        assert counts == {"shop_orders.customer_id": (3, 2, 1), "order_lines.order_id": (3, 2, 1), "order_payments.order_id": (1, 0, 0),
                          "order_reviews.order_id": (1, 1, 1), "order_lines.product_id": (3, 2, 1), "order_lines.seller_id": (3, 0, 0),
                          "shop_customers.customer_zip_code_prefix": (1, 0, 0), "sellers.seller_zip_code_prefix": (1, 1, 1)}
        aside = spark.read.parquet(str(tmp_path / "orphans")).collect()
        assert {r.reference: sum(s.reference == r.reference for s in aside) for r in aside} == {k: v[1] for k, v in counts.items() if v[1]}
    copy = json.loads(next(r.row for r in aside if r.reference == "order_reviews.order_id"))
    assert copy["order_id"] == "o3" and copy["review_comment_title"] is None and len(copy) == 7
