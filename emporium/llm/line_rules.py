"""Quality rules: fixed limits per document, and lines that recur across documents.

Menus, licence notes and other boilerplate recur line by line in many texts of one
host.  Lines are normalised and hashed, the distinct texts that hold a line are
counted per host, and lines above the limit do not count as content.  A document
that consists mostly of such lines is depleted and rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import WORD, staged, text_of

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def _covered_words(places: str) -> Column:
    """Words inside windows of three that start at ``places``, in rising order."""
    step = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    return F.aggregate(step, F.lit(0), lambda total, n: total + n).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of each whole text, and its ``lines`` that hold a word."""
    measured = (docs
                .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
                .withColumn("lines", F.filter(F.split("text", "\n"), lambda s: s.rlike(WORD)))
                .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
                .withColumn("windows", F.when(F.size("words") > 3, F.slice(F.transform(
                    "hashes", lambda h, i: F.shiftleft(h, 2).bitwiseXOR(F.shiftleft(F.get("hashes", i + 1), 1))
                    .bitwiseXOR(F.get("hashes", i + 2))), 1, F.size("words") - 2)))
                .withColumn("ranked", F.when(
                    F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
                .withColumn("places", F.sort_array(F.transform(F.filter("ranked", lambda x, i: (
                    (x["h"] == F.get("ranked", i - 1)["h"]) & (i > 0)) | F.coalesce(
                    x["h"] == F.get("ranked", i + 1)["h"], F.lit(False))), lambda x: x["i"]))))
    return measured.select(
        *docs.columns, "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered_words("places"), F.lit(0)).cast("long").alias("n_repeat_words"))


def _normal(line: Column) -> Column:
    """Case and outer white space do not tell lines apart."""
    return F.lower(F.trim(line))


def judge_documents(docs: DataFrame, *, min_words: int = 50, max_repeat_percent: int = 50,
                    common_texts: int = 20, min_content: float = 0.5) -> DataFrame:
    """``doc_id``, the measures of every whole text, ``base_failed`` and ``kept``.

    ``source`` is a document's host.  A line is boilerplate where more than
    ``common_texts`` distinct texts of the host hold it, however many texts the host
    has: a growing host never turns boilerplate into content.  A document whose other
    lines make up less than ``min_content`` of its characters is depleted.  Copies of a text count as
    one text, so a document is not rejected for having copies.  A null text has no
    words and fails; a null host is a host of its own; each row gives one row."""
    measured = text_measures(docs.select("doc_id", F.col("source").cast("string").alias("host"), text_of().alias("text")))
    stored = staged(measured.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "host", F.xxhash64("text").alias("text_no"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.transform("lines", lambda s: F.struct(F.xxhash64(_normal(s)).alias("line"), F.length(s).alias("chars"))
                    ).alias("lines")), "line-rules")
    lines = stored.select("row_no", "host", "text_no", F.explode("lines").alias("x")).select("*", "x.*").drop("x")
    common = (lines.groupBy("host", "line").agg(F.count_distinct("text_no").alias("n"))
              .filter(F.col("n") > common_texts)
              .select(F.col("host").alias("h"), F.col("line").alias("common_line")))
    lost = (lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("common_line")))
            .groupBy("row_no").agg(F.sum("chars").alias("lost")))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    content = 1 - F.coalesce("lost", F.lit(0)) / F.greatest(total, F.lit(1))
    return (stored.join(lost, "row_no", "left").withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (content >= min_content)).alias("kept"),
                    content.alias("content")))
