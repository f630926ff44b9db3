"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of
    ``links`` (``a``, ``b``: long).

    Each round hangs a node's larger neighbours on its smallest one, then its
    smaller neighbours; stars of one component merge until nothing changes.  Rounds
    grow with the logarithm of the number of nodes.  Hot nodes only meet minima,
    which Spark computes within each task first, and joins, which it splits."""
    edges = staged(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = (both.join(lowest, F.col("a") == F.col("node")).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        small = (large.join(lowest, F.col("a") == F.col("node"))
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).filter("a != b").distinct())
        edges = staged(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
