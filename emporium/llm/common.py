"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def new_folder(spark, name: str) -> str:
    """A path not used before, in the folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later stages then start from files that outlive a lost executor, and do
    not repeat the work behind them."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(name: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def with_group(rows: DataFrame, groups: DataFrame, keys: list[str], size: str = "n") -> DataFrame:
    """``rows`` joined to the row of ``groups`` with equal ``keys``; others are dropped.

    ``size`` says how many rows a group has.  Groups that hold over a 4096th of all rows
    are fewer than 4096, so they are sent to the rows; only the others are shuffled, and no
    task gets a large group.  Both tables are read more than once: pass stored ones."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.filter(F.col(size) * 4096 > total))
    others = rows.join(large.select(keys), keys, "left_anti").join(groups.filter(F.col(size) * 4096 <= total), keys)
    return rows.join(large, keys).unionByName(others)


def perhaps_among(rows: DataFrame, key: str, wanted: DataFrame, name: str, bits: int = 26) -> DataFrame:
    """``rows`` without most of those whose ``key``, a 64-bit hash, is not in column
    ``name`` of ``wanted``; none that is there gets lost.

    The wanted hashes mark places in a bitmap of 2^``bits`` bits, which is sent to the rows
    whatever their number.  It spares a later join the shuffle of rows that can't match.
    Let that be an inner join: Spark moves a semi join ahead of this filter."""
    place = F.col("_place")
    marked = (wanted.select(F.pmod(name, F.lit(1 << bits)).alias("_place"))
              .groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bitmap")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_place", F.pmod(key, F.lit(1 << bits)))
            .join(F.broadcast(marked), F.bitmap_bucket_number(place) == F.col("_bucket"))
            .filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns))
