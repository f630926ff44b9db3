"""Find personal data: by pattern, and by contexts learned from what patterns find.

Four patterns give the seeds: e-mail addresses, IP addresses, payment-card and
phone numbers.  The two words before a seed form a lexical pattern.  Patterns and
the identifier-like values after them are a bipartite graph, over which Spark
scores in turn: a pattern scores the mean confidence of its distinct values, a
value the best score of its trusted patterns.  Values that trusted patterns
introduce are then reported too, such as a number written in a form that no seed
pattern knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import staged, text_of
from emporium.llm.spans import spans

KINDS = ("email", "ip", "card", "phone")
# Each pattern may only begin where a run of its first characters does, or right
# after the match before: the same matches, without trying every tail of a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word of digits and punctuation, whole.
_NUMBER = r"[^\s0-9@\p{L}]*+[0-9][^\s@\p{L}]*+(?!\S)"
# Such words in a row, parted by blanks or dashes but not by the end of a clause, or else
# a whole word with at least one digit or @.
IDENTIFIER = rf"(?<!\S)(?:{_NUMBER}(?:(?<![,;:.!?])\x20++(?:[-/\u2013]\x20++)?{_NUMBER})*+|[^\s0-9@]*+[0-9@]\S*+)"
_SPAN = "array<struct<kind:int,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":  # long runs of digits are no number up to 255 unless zeros lead
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
            "^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    digits = _digits(value)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)


def _placed(span: Column, *more: Column) -> Column:
    """A span for the graph: its place, its value's hash and the two words before it,
    in lower case and with all digits alike."""
    lead = F.regexp_extract(span["before"], r"(\S+\s+\S+)\s+$", 1)
    return F.struct(*more, span["start"].alias("start"), span["end"].alias("end"), F.sha2(span["value"], 256).alias("value"),
                    F.regexp_replace(F.lower(lead), "[0-9]", "0").alias("pattern"))


def _seeds(place: int, kind: str) -> Column:
    """The valid matches of one kind, whose values lie in the column of its name."""
    valid = F.filter(spans(F.col("text"), PATTERNS[kind], F.col(kind), before=60), lambda s: _valid(kind, s["value"]))
    return F.when(F.size(kind) > 0, F.transform(valid, lambda s: _placed(s, F.lit(place).alias("kind"))))


def _seeds_and_candidates(docs: DataFrame) -> DataFrame:
    """Per document its seeds and all identifier-like words and rows of numbers."""
    found = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", text_of().alias("text"))
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = found.withColumn("word", F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))
    words = F.filter(spans(F.col("text"), IDENTIFIER, F.col("word"), before=60),
                     lambda s: s["value"].contains("@") | (F.length(_digits(s["value"])) >= 7))
    seeds = F.array_compact(F.array(*[_seeds(n, kind) for n, kind in enumerate(KINDS)]))
    return found.select("row_no", "doc_id", F.flatten(seeds).alias("seeds"),
                        F.when(F.size("word") > 0, F.transform(words, lambda s: _placed(s))).alias("words"))


def learned_spans(found: DataFrame, *, rounds: int = 3, min_score: float = 0.8, min_values: int = 5) -> DataFrame:
    """Spans that trusted patterns introduce and no seed overlaps, by ``row_no``.

    A pattern is trusted for a kind if at least ``min_values`` distinct values
    follow it and their mean confidence reaches ``min_score``."""
    seeds = found.select("row_no", F.explode("seeds").alias("w")).select("row_no", "w.*")
    other = (found.select("row_no", "seeds", F.explode("words").alias("w"))
             .filter(~F.exists("seeds", lambda s: (s["start"] < F.col("w.end")) & (s["end"] > F.col("w.start"))))
             .select("row_no", F.lit(None).cast("int").alias("kind"), "w.*"))
    words = staged(seeds.union(other).filter("pattern != ''").withColumnRenamed("kind", "seed"), "identifiers")
    edges = words.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    sure = edges.filter("seed is not null").groupBy("value", F.col("seed").alias("kind")).agg(F.lit(1.0).alias("sure"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).filter(F.col("n") >= min_values)
    trusted = None
    for step in range(rounds):
        if trusted is not None:
            known = edges.join(trusted, "pattern").groupBy("value", "kind").agg(F.max("score").alias("sure"))
            sure = sure.unionByName(known).groupBy("value", "kind").agg(F.max("sure").alias("sure"))
        trusted = staged(
            edges.join(sure, "value").groupBy("pattern", "kind").agg(F.sum("sure").alias("total"))
            .join(sizes, "pattern").withColumn("score", F.col("total") / F.col("n"))
            .filter(F.col("score") >= min_score).select("pattern", "kind", "score"), f"patterns-{step}")
    return (words.filter("seed is null").join(trusted, "pattern").groupBy("row_no")
            .agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned")))


def find_personal_data(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id`` and the sorted spans (``kind`` by its place in KINDS, ``start``,
    ``end``) in the whole text: ``seeds`` by pattern, ``spans`` with what the
    learned contexts add.  A null text has none; every row of ``docs`` gives one
    row, repeated or not."""
    found = staged(_seeds_and_candidates(docs), "personal-data")
    learned = learned_spans(found, **settings)
    seeds = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("seeds", seeds).join(learned, "row_no", "left").select(
        "doc_id", F.array_sort("seeds").alias("seeds"),
        F.array_sort(F.concat("seeds", F.coalesce("learned", F.array().cast(_SPAN)))).alias("spans"))
