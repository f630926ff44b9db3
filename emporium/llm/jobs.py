"""Corpus jobs over a folder of tables: each reads ``documents`` (and what else
it needs) whole and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (decontaminate, importance, line_rules, middles, mixing, near_lines, order_minhash,
                          passages, personal_data, repeats, secret_ledger, target_resampling, token_files)
from emporium.llm.common import new_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs)
    return plan.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the corpus's token files, with a checksum
    of the ids as read back.  ``TOKENIZER_DIR`` names the folder of vocabularies."""
    stored = token_files.tokenized(read(spark, folder, "documents"),
                                   os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _listed(spans: str, field: str, names: tuple[str, ...]) -> Column:
    """Spans as ``name:start:end``, joined by commas."""
    named = F.array(*map(F.lit, names))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(named, s[field]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: str, field: str, place: int) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == place)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what the fixed
    patterns find, and all spans with those that learned contexts add."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    return found.select(
        "doc_id", *[_count("seeds", "kind", n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS)],
        F.sha2(_listed("seeds", "kind", personal_data.KINDS), 256).alias("base_sha256"),
        _listed("spans", "kind", personal_data.KINDS).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, scanned once per distinct text with a ledger
    begun for this run."""
    found = secret_ledger.find_secrets(read(spark, folder, "documents"), new_folder(spark, "secret-ledger"))
    names = tuple(secret_ledger.RULES)
    listed = _listed("spans", "rule", names)
    return found.select("doc_id", *[_count("spans", "rule", n).alias(f"n_{name}") for n, name in enumerate(names)],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def resembling_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling draws, with their log weights.
    Documents labelled good are the target."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    drawn = importance.resample(docs, read(spark, folder, "labels"))
    return drawn.select("row.doc_id", "weight", F.lit(True).alias("kept"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return line_rules.judge_documents(read(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies; one document of each class is kept."""
    return order_minhash.near_copies(read(spark, folder, "documents")).drop("content")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with place and similarity."""
    return decontaminate.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands elsewhere in runs of 200 bytes, and a
    hash of the rest."""
    rest = repeats.without_repeats(read(spark, folder, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that equal or closely resemble an earlier line."""
    found = near_lines.repeated_lines(read(spark, folder, "documents"))
    return found.withColumn("n_equal", F.size("equal").cast("long")).withColumn("n_similar", F.size("similar").cast("long"))


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score against the words of ``benchmark``, and the rank of
    the tenth that is drawn."""
    found = target_resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), words=(1, 1))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut for filling in its middle, with hashes of the output and
    of the text restored from it."""
    moved = middles.move_middles(read(spark, folder, "documents"))
    return moved.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(middles.restored(), 256).alias("restored_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of 20 words or more that occur
    earlier, and a hash of the rest."""
    rest = passages.without_passages(read(spark, folder, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
