"""Column profiles of the order master.

Both profiles run as a fixed number of distributed passes whatever the row
count: one wide aggregate for null counts and ranges, and for text columns a
single unpivot to (column, value) pairs that is de-duplicated by a shuffle on
the pair, so no column's values are ever gathered in one place.  Values are
collected only for columns with at most 30 distinct values, to list small
domains; the distinct counts decide which columns those are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)

from emporium.functions.exact import pct2

# Text columns with at most this many distinct values are listed in full.
MAX_LISTED_VALUES = 30


def _is_time(dt) -> bool:
    return isinstance(dt, (TimestampType, TimestampNTZType, DateType))


def _number_text(c: Column) -> Column:
    """A number rounded to 2 decimals, half away from zero, in plain notation with at
    least one decimal; infinities and the like by name."""
    plain = c.cast("string").try_cast("decimal(38,2)").cast("string")
    return F.coalesce(F.regexp_replace(plain, "0$", ""), c.cast("string"))


def _text_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: distinct count, smallest value and, for columns with at
    most MAX_LISTED_VALUES distinct values, all of them sorted."""
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n bigint, smallest string, firsts array<string>")
    pairs = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct())
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"),
                                              F.min("value").alias("smallest"))
    small = counts.filter(F.col("n") <= MAX_LISTED_VALUES).select("column_name")
    firsts = (pairs.join(F.broadcast(small), "column_name")
              .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("firsts")))
    return counts.join(firsts, "column_name", "left")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, missing count and share, and a value summary.

    Timestamps: 'min to max'; numbers: 'min to max' with whole numbers shown
    without decimals; text with at most 30 distinct values: the sorted values
    joined by ', '; other text: 'e.g. <smallest> (<n> unique)'; null when the
    column has no value."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [(F.count(F.lit(1)) - F.count(c)).alias(f"m{i}")]
        if not isinstance(f.dataType, StringType):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        dt = f.dataType
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        if _is_time(dt):
            fmt = "yyyy-MM-dd HH:mm:ss"
            rng = F.concat(F.date_format(lo, fmt), F.lit(" to "), F.date_format(hi, fmt))
        elif isinstance(dt, NumericType):
            whole = (F.floor(lo.cast("double")) == lo.cast("double")) & \
                    (F.floor(hi.cast("double")) == hi.cast("double"))
            rng = F.when(whole, F.concat(lo.cast("decimal(38,0)").cast("string"), F.lit(" to "),
                                         hi.cast("decimal(38,0)").cast("string"))) \
                   .otherwise(F.concat(_number_text(lo), F.lit(" to "), _number_text(hi)))
        elif isinstance(dt, StringType):
            rng = F.lit(None).cast("string")
        else:
            rng = F.concat(lo.cast("string"), F.lit(" to "), hi.cast("string"))
        rows.append(F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(dt.simpleString()).alias("data_type"),
            F.col(f"m{i}").alias("missing_count"),
            pct2(F.col(f"m{i}"), F.col("_rows")).alias("missing_pct"),
            rng.alias("numeric_range")))
    base = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    texts = _text_values(df, [f.name for f in fields if isinstance(f.dataType, StringType)])
    joined = base.join(F.broadcast(texts), "column_name", "left")
    listed = F.when(F.col("n") <= MAX_LISTED_VALUES, F.array_join(F.col("firsts"), ", ")) \
        .otherwise(F.concat(F.lit("e.g. "), F.col("smallest"), F.lit(" ("),
                            F.col("n").cast("string"), F.lit(" unique)")))
    value_range = F.when(F.col("n").isNotNull(), listed).otherwise(F.col("numeric_range"))
    return (joined.select("position", "column_name", "data_type", "missing_count", "missing_pct",
                          value_range.alias("value_range"))
            .orderBy("position").drop("position"))


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Approximate distinct non-null values and exact null count of every column.

    One pass keeps a HyperLogLog sketch of 2^13 registers per column: estimates lie within
    2.5 % in 95 of 100 cases.  Each task sends one sketch per column."""
    found = df.agg(*[F.struct(
        F.lit(c).alias("column_name"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(13))), F.lit(0)).alias("distinct_values"),
        (F.count("*") - F.count(c)).alias("null_count")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return found.select(F.inline(F.array(*found.columns)))


def orders_master_profile(mp) -> DataFrame:
    """Column profile of the order master (read in three passes, so from its
    stored rows)."""
    return column_profile(mp.settled_master)


def orders_master_cardinality(mp) -> DataFrame:
    """Approximate distinct counts of the order master's columns."""
    return approx_column_cardinality(mp.master)
