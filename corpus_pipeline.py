"""Prepare a training corpus: choose good documents, drop near copies and documents
with benchmark items, mix the sources, and write token files.

``run(spark, folder)`` takes ``documents.parquet`` of the folder through all stages.
Each stage's result is written as Parquet in the cluster's shared folder and read
again by the next one, so a lost executor never repeats earlier stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontaminate, importance, mixing, order_minhash, token_files
from emporium.llm.common import staged, text_of
from emporium.llm.jobs import read


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble those labelled good.  Rows alike in id and text stay or go
    together; null texts count as empty."""
    return importance.resample(docs, read(spark, folder, "labels")).select("row.*")


def _content(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``row``, with its ``id`` and a hash of its text (``content``),
    which no column of the documents can clash with."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.unhex(F.md5(text_of())).alias("content"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies.  Of rows alike in id and text one
    stays; rows with a null id take part like others."""
    kept = staged(order_minhash.near_copies(docs).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("content").alias("kept_content")).distinct(), "kept")
    rows = _content(docs)
    return (rows.join(kept, rows.id.eqNullSafe(kept.kept_id) & (rows.content == kept.kept_content), "left_semi")
            .dropDuplicates(["id", "content"]).select("row.*"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  Only the text decides: another document with
    the same id, or none, stays."""
    rows = _content(docs)
    # The search returns ids; a hash of the text serves as one that tells all texts apart.
    texts = rows.select(F.xxhash64("content").alias("doc_id"), F.col("row.text").alias("text"))
    leaks = staged(decontaminate.find_items(texts, read(spark, folder, "benchmark"))
                   .select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return rows.join(leaks, F.xxhash64("content") == F.col("leak"), "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus with its sources at their target weights: some documents repeat, others
    go.  A null source is one of its own."""
    return mixing.mixed_documents(docs)


def token_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files written, with the ids.  A null text
    has the end id alone."""
    return token_files.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("good documents", good_documents),
    ("near copies", one_of_each_class),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_sources),
    ("token files", token_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
