"""Per-order review summaries kept current from a stream of review rows.

The stream is aggregated by order_id in Spark's state store (sum and count of
scores, earliest creation, latest answer), with no watermark: a review months
late still updates its order, and nothing is dropped.  In update mode each
micro-batch emits the new totals of the orders it touched, which are appended
as that batch's version of those keys (see :mod:`emporium.streaming.changelog`).
A restart resumes from the checkpoint: committed batches are not replayed, an
uncommitted one is re-run with the same rows and overwrites its own folder.
At large state sizes run with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.exact import r2_ratio
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.streaming.changelog import ChangeLog


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["order_reviews"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def running_review_summary(reviews: DataFrame) -> DataFrame:
    """Streaming aggregate: per order, the clean review summary of all rows so far."""
    totals = reviews.groupBy("order_id").agg(
        F.sum(F.col("review_score").cast("long")).alias("_sum"),
        F.count("review_score").alias("_scored"),
        F.count(F.lit(1)).alias("review_count"),
        F.min("review_creation_date").alias("first_review_date"),
        F.max("review_answer_timestamp").alias("last_review_answer_date"))
    return totals.select("order_id", r2_ratio("_sum", "_scored").alias("avg_review_score"),
                         "review_count", "first_review_date", "last_review_answer_date")


def start_review_scores(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the job: reviews under ``source`` -> summaries under ``table_path``."""
    summary = running_review_summary(review_stream(spark, source, max_files_per_trigger))
    writer = (summary.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(ChangeLog(spark, table_path).write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_review_scores(spark: SparkSession, table_path: str) -> DataFrame:
    return ChangeLog(spark, table_path).read().select(
        "order_id", "avg_review_score", "review_count", "first_review_date",
        "last_review_answer_date")
