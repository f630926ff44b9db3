"""Scan texts for secrets once per content and rule version.

Every text is addressed by its hash.  A ledger in a shared folder remembers
which rule versions have seen which content and what they found.  A scan reads
only content with unseen rules, appends its findings, and joins them back to all
rows that hold the content, so copies and old versions cost nothing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import text_of
from emporium.llm.spans import spans


class Rule(NamedTuple):
    """A pattern, and the least length of what its ``group`` matched; matches
    below it are dropped.  A changed rule needs a new version."""
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


RULES = {
    "assign": Rule(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": Rule(r"AKIA[A-Z0-9]{16,}+"),
    "hex": Rule(r"[0-9a-f]{24,}+"),
}
LEDGER = "blob string, scans array<struct<rule:string,spans:array<struct<start:int,end:int>>>>"


def _findings(name: str, rule: Rule) -> Column:
    """What a rule finds, with its version; null where it isn't to be run."""
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least
    found = F.transform(F.filter(spans(F.col("text"), rule.pattern, F.col(name)), long_enough),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(F.col(name).isNotNull(), F.struct(
        F.lit(f"{name}@{rule.version}").alias("rule"),
        F.when(F.size(name) > 0, found).otherwise(none).alias("spans")))


def _scan(blobs: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    for name, rule in rules.items():
        blobs = blobs.withColumn(name, F.when(F.array_contains("todo", f"{name}@{rule.version}"),
                                              F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))))
    return blobs.select("blob", F.array_compact(F.array(*[_findings(*x) for x in rules.items()])).alias("scans"))


def find_secrets(docs: DataFrame, ledger: str, rules: dict[str, Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``rule`` by its place in ``rules``,
    ``end``, sorted) of every row of ``docs``; a null text has none.

    ``ledger`` is a folder that all executors share.  It is begun where it does
    not exist, and only ever added to."""
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    wanted = F.array(*[F.lit(f"{name}@{rule.version}") for name, rule in rules.items()])
    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = (known.select("blob", F.explode("scans.rule").alias("rule"))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
    blob = F.sha2(text_of(), 256).alias("blob")
    blobs = docs.select(blob, text_of().alias("text")).dropDuplicates(["blob"])
    unseen = (blobs.join(seen, "blob", "left")
              .withColumn("todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
              .filter(F.size("todo") > 0))
    _scan(unseen, rules).write.mode("append").parquet(ledger)

    places = F.create_map(*[F.lit(x) for n, (name, rule) in enumerate(rules.items())
                            for x in (f"{name}@{rule.version}", n)])
    found = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("scans").alias("scan"))
             .filter(F.array_contains(wanted, F.col("scan.rule")))
             .select("blob", places[F.col("scan.rule")].alias("rule"), F.explode("scan.spans").alias("s"))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("s.start", "rule", "s.end"))).alias("spans")))
    return docs.select("doc_id", blob).join(found, "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:int,rule:int,end:int>>")).alias("spans"))
