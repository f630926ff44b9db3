"""Merge new extracts into a stored order master so it equals a full rebuild.

The store keeps every merged extract of the four order tables (one folder per
table and batch) next to the master, which is partitioned by purchase year
and month.  Merging a batch:

1. stores the batch's rows (overwriting the batch's own folder, so merging the
   same batch again changes nothing);
2. takes the orders the batch touches and gathers all stored rows of those
   orders; a row re-sent in several extracts counts as often as it occurs in
   the extract holding the most copies of it, so re-sent rows are not counted
   twice while repeats inside one extract keep their weight;
3. rebuilds those orders with the batch master code (all 30 columns);
4. rewrites only the year-month partitions holding touched orders: untouched
   orders there are copied, touched ones replaced.  The new partitions are
   staged under the checkpoint folder first, because Spark cannot overwrite
   a path it is reading from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.operators.clean import (clean_order_items, clean_order_payments,
                                      clean_order_reviews, clean_product_categories,
                                      unique_order_lines)
from emporium.operators.master import assemble_master, read_master
from emporium.session import ensure_checkpoint_dir
from emporium.sources.raw import read_raw
from emporium.sources.schemas import ORDER_TABLES, RAW_SCHEMAS

PARTITIONS = ["purchase_year", "purchase_month"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def max_multiplicity_union(rows: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Rows of several extracts, each distinct row repeated as often as in the
    extract where it occurs most."""
    cols = [c for c in rows.columns if c != batch_col]
    per_batch = rows.groupBy(*cols, batch_col).agg(F.count(F.lit(1)).alias("_m"))
    most = per_batch.groupBy(*cols).agg(F.max("_m").alias("_m"))
    return most.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m").cast("int"))).alias("_i")) \
        .drop("_i")


class MasterStore:
    def __init__(self, spark: SparkSession, path: str, customers: DataFrame,
                 products: DataFrame, category_names: DataFrame):
        self.spark = spark
        self.path = path
        self.raw_path = os.path.join(path, "raw")
        self.master_path = os.path.join(path, "master")
        self.customers = customers
        self.categories = clean_product_categories(products, category_names)

    @classmethod
    def at(cls, spark: SparkSession, path: str, folder: str) -> "MasterStore":
        """A store whose static tables come from the raw extracts in ``folder``."""
        return cls(spark, path, read_raw(spark, folder, "shop_customers"),
                   read_raw(spark, folder, "products"), read_raw(spark, folder, "category_names"))

    def _stored(self, name: str, touched: DataFrame) -> DataFrame:
        schema = RAW_SCHEMAS[name]
        rows = self.spark.read.schema(_with_batch(schema)).parquet(
            os.path.join(self.raw_path, name))
        mine = rows.join(touched, "order_id", "left_semi")
        return max_multiplicity_union(mine).select(*schema.fieldNames())

    def merge(self, batch: str, tables: dict[str, DataFrame]) -> None:
        """Merge one extract (the four order tables) under the name ``batch``."""
        for name in ORDER_TABLES:
            (tables[name].select(*RAW_SCHEMAS[name].fieldNames()).write.mode("overwrite")
             .parquet(os.path.join(self.raw_path, name, f"batch={batch}")))
        touched = tables["shop_orders"].select("order_id")
        for name in ORDER_TABLES[1:]:
            touched = touched.unionByName(tables[name].select("order_id"))
        touched = touched.distinct().checkpoint(eager=True)
        stored = {name: self._stored(name, touched) for name in ORDER_TABLES}
        rebuilt = assemble_master(
            stored["shop_orders"], self.customers, clean_order_reviews(stored["order_reviews"]),
            clean_order_payments(stored["order_payments"]),
            clean_order_items(unique_order_lines(stored["order_lines"]), self.categories))
        if not path_exists(self.spark, self.master_path):
            rebuilt.write.partitionBy(*PARTITIONS).parquet(self.master_path)
            return
        rebuilt = self._staged(rebuilt)
        months = rebuilt.select(*PARTITIONS).distinct()
        kept = self._staged(read_master(self.spark, self.master_path).join(F.broadcast(months), PARTITIONS, "left_semi")
                            .join(touched, "order_id", "left_anti"))
        (kept.unionByName(rebuilt).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(self.master_path))

    def _staged(self, rows: DataFrame) -> DataFrame:
        """``rows`` from a copy under the checkpoint folder."""
        path = os.path.join(ensure_checkpoint_dir(self.spark), f"merge-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def tables(self) -> dict[str, DataFrame]:
        """The four order tables over all extracts merged so far."""
        return {name: max_multiplicity_union(self.spark.read.schema(_with_batch(RAW_SCHEMAS[name])).parquet(os.path.join(self.raw_path, name)))
                .select(*RAW_SCHEMAS[name].fieldNames()) for name in ORDER_TABLES}

    def current(self) -> DataFrame:
        return read_master(self.spark, self.master_path)


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch", StringType())])
