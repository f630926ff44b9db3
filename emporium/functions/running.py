"""Running totals, ranks and order statistics over whole tables.

A window over all rows, or over all rows of one busy key, would run in a single
task.  Here rows are dealt into range slices, so that slices follow each other in the
wanted order; totals run inside each slice and are shifted by what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir


def totals_before(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, str]) -> DataFrame:
    """``df`` with new columns: for each pair ``new: column`` of ``sums``, the sum of
    ``column`` over the rows of the same ``keys`` that come earlier in ``order``.

    Rows of one key must differ in ``order``; where they don't, their sequence is
    arbitrary.  Null keys form a key of their own.  Without earlier rows the sum is 0."""
    ensure_checkpoint_dir(df.sparkSession)
    # The slices are stored, since all uses below must see the same ones.
    sliced = (df.repartitionByRange(*map(F.col, keys), *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    # Only the first key of a slice can continue from earlier slices, so this table has
    # at most one row per slice.
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = sliced.groupBy("_slice", *keys).agg(*[F.sum(c).alias(new) for new, c in sums.items()])
    key = F.struct(F.lit(0), *keys)
    shifts = (per_slice.select("_slice", key.alias("_key"), F.count("_slice").over(earlier).alias("_slices"),
                               *[F.sum(new).over(earlier).alias(f"_{new}") for new in sums])
              .filter("_slices > 0").drop("_slices"))
    inside = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    run = sliced.select("*", *[F.sum(c).over(inside).alias(new) for new, c in sums.items()])
    shifted = run.join(F.broadcast(shifts), "_slice", "left")
    return shifted.select(*df.columns, *[
        (F.coalesce(new, F.lit(0)) + F.when(key == F.col("_key"), F.coalesce(f"_{new}", F.lit(0))).otherwise(0)).alias(new)
        for new in sums])


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 1, in ``order``."""
    counted = totals_before(df.withColumn("_one", F.lit(1).cast("long")), [], order, {name: "_one"})
    return counted.drop("_one").withColumn(name, F.col(name) + 1)


def quantile_cuts(df: DataFrame, column: str, parts: int) -> DataFrame:
    """One row with the array ``cuts``: the non-null values of ``column`` at which its
    sorted values pass 1/``parts``, 2/``parts``, ... of their number, ties included.

    Of any value, the number of cuts below it is floor(``parts`` * b / n), where b of
    all n values are below it."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    placed = totals_before(counts, [], [F.asc("value")], {"below": "n"})
    total = placed.agg(F.sum("n").alias("total"))

    def passed(rows: Column) -> Column:
        return F.floor(rows * parts / F.col("total")).cast("int")

    crossed = placed.join(F.broadcast(total)).select(
        "value", (passed(F.col("below") + F.col("n")) - passed(F.col("below"))).alias("times")).filter("times > 0")
    return crossed.agg(F.flatten(F.collect_list(F.array_repeat("value", F.col("times")))).alias("cuts"))
