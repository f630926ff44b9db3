"""Streaming jobs run over a folder of raw Parquet extracts.

Each job reads the order tables of ``folder`` as file streams, processes
everything available (``availableNow``) and returns the resulting table.
Output and streaming checkpoints go to a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage; rerunning against the same output folder resumes from its
checkpoint instead of starting over.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.session import ensure_checkpoint_dir
from emporium.sources.raw import read_raw, stream_source
from emporium.sources.schemas import ORDER_TABLES
from emporium.streaming.master import STREAM_COLUMNS, MasterRefresh
from emporium.streaming.reviews import current_review_scores, start_review_scores


def run_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def review_stream_scores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-order review summaries kept by a streaming aggregation of the reviews."""
    output = output or run_folder(spark, "review-scores")
    query = start_review_scores(spark, stream_source(spark, folder, "order_reviews"),
                                os.path.join(output, "table"), os.path.join(output, "checkpoint"))
    query.awaitTermination()
    return current_review_scores(spark, os.path.join(output, "table"))


def master_stream_refresh(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The order master kept current from streams of the four order tables."""
    output = output or run_folder(spark, "master-refresh")
    refresh = MasterRefresh(spark, os.path.join(output, "state"),
                            read_raw(spark, folder, "shop_customers"),
                            read_raw(spark, folder, "products"),
                            read_raw(spark, folder, "category_names"))
    query = refresh.start({t: stream_source(spark, folder, t) for t in ORDER_TABLES},
                          os.path.join(output, "checkpoint"))
    query.awaitTermination()
    return refresh.current().select(*STREAM_COLUMNS)
