"""The order master kept current while orders, lines, payments and reviews
arrive as streams.

The four sources are unioned into one stream of tagged rows, and one streaming
aggregation keeps what the master needs of each order as state: the order's row, its
distinct lines, and sums over its payments and reviews.  A batch emits only the orders
it touches, so its work follows their number and not all that ever arrived.  Their
master rows are assembled by the code of the batch build, with customers and product
categories looked up in the static tables, and written to a change log.

Restarts resume from the checkpoint, and a batch run again replaces its own changes,
so no row counts twice.  For large states choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.exact import money_sum, r2_ratio
from emporium.operators.clean import LINE_COLUMNS, clean_order_items, clean_product_categories
from emporium.operators.master import MASTER_COLUMNS, assemble_master
from emporium.session import ensure_checkpoint_dir
from emporium.sources.schemas import ORDER_TABLES, RAW_SCHEMAS
from emporium.streaming.changelog import ChangeLog

STREAM_COLUMNS = ["order_id", "order_status", "is_late", "delay_days", "avg_review_score",
                  "review_count", "review_group", "total_payment_value", "payment_row_count",
                  "item_row_count", "total_order_item_value", "product_categories"]


def _tagged(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None) -> DataFrame:
    """Union of the four order streams: the row of each table is in the column of its
    name, which is null for the others."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    return reduce(DataFrame.unionByName, [
        spark.readStream.schema(RAW_SCHEMAS[name]).options(**options).parquet(sources[name]).select("order_id", *[
            (F.struct(*RAW_SCHEMAS[t].names) if t == name else F.lit(None).cast(RAW_SCHEMAS[t])).alias(t) for t in ORDER_TABLES])
        for name in ORDER_TABLES])


def order_state(rows: DataFrame) -> DataFrame:
    """What the master needs of each order, from any number of its rows in any sequence."""
    line = F.when(F.col("order_lines").isNotNull(), F.struct(*[f"order_lines.{c}" for c in LINE_COLUMNS]))
    return rows.groupBy("order_id").agg(
        F.max("shop_orders").alias("order"),  # copies of one row
        F.collect_set(line).alias("lines"),
        F.count("order_payments").alias("payment_row_count"), money_sum("order_payments.payment_value").alias("total_payment_value"),
        F.collect_set("order_payments.payment_type").alias("payment_types"),
        F.max("order_payments.payment_installments").alias("max_installments"),
        F.count("order_reviews").alias("review_count"), F.count("order_reviews.review_score").alias("scores"),
        F.sum("order_reviews.review_score").alias("score_sum"))


class MasterRefresh:
    """Streaming refresh of the master under ``target``."""

    def __init__(self, spark: SparkSession, target: str, customers: DataFrame,
                 products: DataFrame, category_names: DataFrame):
        self.spark = spark
        self.log = ChangeLog(spark, os.path.join(target, "master"))
        self.customers = customers
        self.categories = clean_product_categories(products, category_names)

    def assembled(self, states: DataFrame) -> DataFrame:
        """Master rows of the orders whose own row has arrived."""
        states = states.filter(F.col("order").isNotNull())
        lines = states.select(F.explode("lines").alias("line")).select("line.*")
        payments = states.filter("payment_row_count > 0").select(
            "order_id", "total_payment_value", "payment_row_count", F.size("payment_types").cast("long").alias("payment_type_count"),
            "max_installments")
        reviews = states.filter("review_count > 0").select(
            "order_id", r2_ratio("score_sum", "scores").alias("avg_review_score"), "review_count")
        return assemble_master(states.select("order.*"), self.customers, reviews, payments, clean_order_items(lines, self.categories))

    def process(self, changed: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        # Stored, as it is read several times and the state must be updated once.
        self.log.write(self.assembled(changed.checkpoint()), batch_id)

    def start(self, sources: dict[str, str], checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = None):
        states = order_state(_tagged(self.spark, sources, max_files_per_trigger))
        writer = (states.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(self.process))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self) -> DataFrame:
        """The current master: latest version of every order seen so far."""
        return self.log.read().select(*MASTER_COLUMNS)
