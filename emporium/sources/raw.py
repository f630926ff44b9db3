"""Readers and writers for the raw extracts.

Parquet extracts are read with the declared schema after a footer-only check
that every declared column exists with its declared type, so a drifted
extract fails loudly instead of loading nulls.  CSV extracts (the original
hand-over format) are read with the same schemas; review messages may hold
quotes, commas and line breaks, hence ``multiLine`` with doubled-quote escapes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporium.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw extract lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str, ext: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{ext}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_source(spark: SparkSession, folder: str, name: str) -> str:
    """Path for a file stream over raw table ``name``: its folder as is, or,
    when the table is a single file, a glob matching exactly that file (file
    streams watch folders or globs, not single files)."""
    path = table_path(folder, name)
    if is_directory(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def schema_problems(found: StructType, declared: StructType) -> list[str]:
    """Columns of ``declared`` that are missing from ``found`` or typed differently."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name}: {have[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    return problems


def read_raw(spark: SparkSession, folder: str, name: str, check: bool = True) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    declared = RAW_SCHEMAS[name]
    path = table_path(folder, name)
    if check:
        problems = schema_problems(spark.read.parquet(path).schema, declared)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV extract with a header row and its declared schema.

    Malformed rows and a header in another order fail the read rather than turning
    into nulls or swapped columns."""
    return (spark.read.schema(RAW_SCHEMAS[name])
            .option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder, replacing earlier content.

    ``single_file`` folds the output into one part file; use it only for small
    report results (dashboard datasets, model tables), never for raw data."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True)
        .option("quote", '"').option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))
