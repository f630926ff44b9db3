"""Raw sources: declared schemas, rejection of drifted extracts, CSV round trip."""

import os
import tempfile

import pytest

from emporium.sources.raw import SchemaMismatch, read_raw, read_raw_csv, write_csv
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def test_declared_schemas_match_extracts(spark, sf001):
    for name in RAW_TABLES:
        assert read_raw(spark, sf001, name).schema == RAW_SCHEMAS[name]


def test_missing_or_mistyped_column_is_rejected(spark, sf001):
    folder = tempfile.mkdtemp(prefix="drift-")
    df = read_raw(spark, sf001, "sellers")
    df.drop("seller_city").write.parquet(os.path.join(folder, "sellers.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column seller_city"):
        read_raw(spark, folder, "sellers")
    orders = read_raw(spark, sf001, "order_payments")
    orders.withColumn("payment_value", orders.payment_value.cast("double")) \
        .write.parquet(os.path.join(folder, "order_payments.parquet"))
    with pytest.raises(SchemaMismatch, match="payment_value"):
        read_raw(spark, folder, "order_payments")


def test_review_text_survives_csv_round_trip(spark):
    # Made-up review text with a line break, quotes, a comma and an emoji.
    text = 'Chegou rápido,\r\nmas "caixa" amassada \U0001F600'
    rows = [("r1", "o1", 4, None, text, None, None), ("r2", "o2", 5, "ok", "", None, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "reviews")
    write_csv(df, path, single_file=True)
    back = read_raw_csv(spark, path, "order_reviews").orderBy("review_id").collect()
    assert back[0].review_comment_message == text
    assert back[0].review_comment_title is None
    assert len(back) == 2
