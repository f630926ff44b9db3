"""Rows that refer to something missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Child table and column, and the table and column it refers to.
REFERENCES = {
    ("shop_orders", "customer_id"): ("shop_customers", "customer_id"),
    ("order_lines", "order_id"): ("shop_orders", "order_id"),
    ("order_payments", "order_id"): ("shop_orders", "order_id"),
    ("order_reviews", "order_id"): ("shop_orders", "order_id"),
    ("order_lines", "product_id"): ("products", "product_id"),
    ("order_lines", "seller_id"): ("sellers", "seller_id"),
    ("shop_customers", "customer_zip_code_prefix"): ("geo_points", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix"): ("geo_points", "geolocation_zip_code_prefix"),
}


def _value_counts(mp, child: str, column: str) -> DataFrame:
    """Each value of a reference with its rows, and whether it leads nowhere.

    Rows are counted per value before the join, so a frequent value is joined once."""
    parent, key = REFERENCES[child, column]
    known = mp[parent].select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
    return (mp[child].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
            .join(known, "value", "left")
            .select("value", "rows", (F.col("value").isNotNull() & F.col("known").isNull()).alias("orphan")))


def orphan_counts(mp) -> DataFrame:
    """For each reference: rows of the child table, rows whose value is missing in the table
    referred to, and distinct such values.  Null refers to nothing and is no orphan."""
    return reduce(DataFrame.unionByName, [
        _value_counts(mp, child, column).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("orphan"), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if("orphan").alias("orphan_values")).select(F.lit(f"{child}.{column}").alias("reference"), "*")
        for child, column in REFERENCES])


def orphan_copies(mp) -> DataFrame:
    """A copy of every orphan row: its ``reference``, the missing ``value`` and the whole row
    as JSON, nulls included."""
    copies = []
    for child, column in REFERENCES:
        lost = _value_counts(mp, child, column).filter("orphan").select(F.col("value").alias(column))
        rows = mp[child].join(lost, column, "left_semi").select(*mp[child].columns)
        copies.append(rows.select(F.lit(f"{child}.{column}").alias("reference"), F.col(column).alias("value"),
                                  F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, copies)


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{column}' AS reference, count(*) AS total_rows, count(*) FILTER ({column} NOT IN (SELECT {key} FROM {parent})) AS orphan_rows, "
    f"count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent})) AS orphan_values FROM {child}"
    for (child, column), (parent, key) in REFERENCES.items())
