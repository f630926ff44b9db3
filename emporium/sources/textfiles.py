"""CSV files that give back exactly what was written.

Plain CSV can't tell null from empty text, and a line break inside a value keeps a file
from being read in parts.  Here null is written as ``\\N``, and text values have their
line breaks and backslashes escaped (``\\n``, ``\\r``, ``\\\\``), so every line is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from emporium.sources.raw import SchemaMismatch

_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": r"\N", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _each_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else f"`{f.name}`"
                       for f in df.schema])


def _escaped(value: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", r"\n"), ("\r", r"\r")):
        value = F.replace(value, F.lit(plain), F.lit(written))
    return value


def _restored(value: Column) -> Column:
    """Parts between escaped backslashes hold no others, so their marks are line breaks."""
    parts = F.split(value, r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(
        p, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r"))), "\\")


def write_text_files(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into the folder ``path``, in place of what it held."""
    _each_text(df, _escaped).write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_text_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_text_files`` wrote, with declared columns and types.

    Columns are matched by name, whatever their order in the files.  A file that lacks a
    declared column or has another one is refused, as is a value of the wrong type."""
    found = spark.read.options(**_OPTIONS).csv(path).columns
    if sorted(found) != sorted(schema.names):
        raise SchemaMismatch(f"{path}: columns {found} instead of {schema.names}")
    in_file = StructType([schema[name] for name in found])
    table = spark.read.options(**_OPTIONS, enforceSchema=False, mode="FAILFAST").schema(in_file).csv(path)
    return _each_text(table.select(*[f"`{name}`" for name in schema.names]), _restored)
