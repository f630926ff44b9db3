"""Choose documents that resemble good ones, by importance resampling.

Two generative models of hashed n-grams are counted: one over labelled good
documents (the target), one over the whole corpus (the raw text).  A document's
weight is the ratio of its probabilities under the two.  Documents are drawn
without replacement in proportion to their weights: each log weight gets Gumbel
noise from a hash of the document, and the highest sums win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emporium.llm.arrow import bounded, ranges, text_bytes
from emporium.llm.common import staged, text_of
from emporium.llm.words import mix, word_hashes

BITS = 18  # 2^18 counters per model
SLICE = 1 << 12


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counter numbers of each text's distinct n-grams, and where each text's begin
    and end.

    The n-grams are runs of four bytes, and one for each full tenth of the words that
    repeat one of the four words before them."""
    data, ends = text_bytes(texts)
    shift, runs = np.uint32(32 - BITS), np.maximum(np.diff(ends) - 3, 0)
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    grams = (padded[:-4] | padded[1:-3] << 8 | padded[2:-2] << 16 | padded[3:-1] << 24) * np.uint32(2654435761) >> shift
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(data))
    grams = grams[left > 3]
    words, cuts = word_hashes(texts)
    again, nth = np.zeros(len(words), np.int64), np.arange(len(words)) - np.repeat(cuts[:-1], np.diff(cuts))
    for back in range(1, 5):
        again[back:] |= (words[back:] == words[:-back]) & (nth[back:] >= back)
    tenths = 10 * np.diff(np.concatenate([[0], np.cumsum(again)])[cuts]) // np.maximum(np.diff(cuts), 1)
    texts_of = np.arange(len(runs), dtype=np.uint64)
    found = np.concatenate([np.repeat(texts_of, runs) << np.uint64(BITS) | grams,
                            np.repeat(texts_of, tenths) << np.uint64(BITS) | ranges(np.zeros_like(tenths), tenths).astype(np.uint64)])
    found.sort()
    found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
    return found & np.uint64((1 << BITS) - 1), np.searchsorted(found >> np.uint64(BITS), np.arange(len(runs) + 1))


def count_features(docs: DataFrame) -> np.ndarray:
    """How many good documents (row 0) and how many of all (row 1) hold each n-gram.

    Every task sums its documents into one table, and Spark adds the tables up in
    slices.  ``docs`` has ``text`` and ``good``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in bounded(batches, "text", 1 << 20):
            grams, cuts = features(batch.column("text"))
            good = np.repeat(batch.column("good").to_numpy(zero_copy_only=False).astype(bool), np.diff(cuts))
            total[0] += np.bincount(grams[good].astype(np.int64), minlength=1 << BITS)
            total[1] += np.bincount(grams.astype(np.int64), minlength=1 << BITS)
        parts = total.reshape(-1, SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()),
                                          pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLICE, np.int64)
        for table in tables:
            for counts in table.counts:
                total += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": table.part[:1], "counts": [total.tobytes()]})

    tables = docs.select("text", "good").mapInArrow(count, "part int, counts binary")
    total = np.zeros((2 << BITS) // SLICE * SLICE, np.int64).reshape(-1, SLICE)
    for row in tables.groupBy("part").applyInPandas(add, "part int, counts binary").collect():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return total.reshape(2, -1)


def log_ratios(counts: np.ndarray, errors: float = 4.0) -> np.ndarray:
    """Log ratio of each n-gram's probability in good and in all text.

    The scale is the median n-gram's: what only bad text holds then does not make
    everything else look good.  Differences within ``errors`` standard errors are
    chance and count as none; larger ones count for what exceeds that."""
    good, every = counts
    order = np.argsort(good / np.maximum(every, 1))
    half = np.searchsorted(np.cumsum(every[order]), every.sum() / 2)
    middle = order[min(half, len(order) - 1)]
    expected = every * (good[middle] / max(every[middle], 1))
    ratio = np.log((good + 1) / (expected + 1))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - errors / np.sqrt(expected + 1), 0)).astype(np.float32)


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``weight``, the log ratio of the whole ``text``, in its place."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    schema = docs.drop("text").schema
    kept = schema.names
    weighed = StructType([*schema, StructField("weight", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            grams, cuts = features(batch.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(shared.value[grams], dtype=np.float64)])
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(np.diff(sums[cuts]))],
                                             [*kept, "weight"])

    return docs.mapInArrow(score, weighed)


def gumbel(seed: int, *keys: str) -> Column:
    """Gumbel noise that follows from the keys alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_highest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th highest number of the only column, by histograms of ever smaller
    ranges: each pass returns at most ``bins`` counts, whatever the number of rows."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while True:
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        found = values.filter(F.col(name).between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()
        for row in sorted(found, key=lambda r: -r.bin):
            if row.n >= k:
                break
            k -= row.n
        if row.low == row.high or row.n == k:
            return row.low
        low, high = row.low, row.high


def resample(docs: DataFrame, labels: DataFrame, *, leniency: float = 12.0, seed: int = 29,
             max_labels: int = 200_000, unlike: float = 0.01) -> DataFrame:
    """The documents drawn: each row of ``docs`` as the struct ``row``, and ``weight``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, and good documents are those of quality 1 that are not toxic, of
    which at most ``max_labels``, chosen by hash, make the target.  Weights grow with the
    table, so they are set against those of the target's own documents: with the median
    at 0, the share ``unlike`` of these lies below ``-leniency``.  The draw has as many
    documents as these weights expect to be good, one at ``-leniency`` being as likely
    good as not.  Noise only decides between
    documents of nearly equal weight, so clearly good ones stay and clearly bad ones
    go.  A null text is empty and has weight 1.  Rows alike in id and text stay or go
    together.  Without labels all documents weigh the same, and nearly all stay."""
    good = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0")
            .select(F.col("doc_id").cast("long").alias("good_id")).distinct()
            .orderBy(F.xxhash64("good_id"), "good_id").limit(max_labels))
    texts = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_of().alias("text"))
    marked = texts.select("id", "text").join(F.broadcast(good), F.col("id") == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good"))
    ratios = log_ratios(count_features(marked))
    noisy = texts.select("row", "id", gumbel(seed, "id", "text").alias("noise"), "text")
    weighed = staged(weigh(noisy, ratios), "weights")
    low, middle = weighed.join(F.broadcast(good), F.col("id") == F.col("good_id"), "left_semi").agg(
        F.percentile_approx("weight", [unlike, 0.5], 10_000)).first()[0] or (-leniency, 0.0)
    # Where good documents weigh the same, any difference beyond rounding counts.
    weighed = weighed.withColumn("likeness", (F.col("weight") - middle) * (leniency / max(middle - low, 0.1)))
    weighed = weighed.withColumn("score", F.col("likeness") + F.col("noise"))
    size = weighed.agg(F.sum(1 / (1 + F.exp(-F.col("likeness") - leniency)))).first()[0]
    if size:
        weighed = weighed.filter(F.col("score") >= kth_highest(weighed.select("score"), max(1, round(size))))
    return weighed.select("row", "weight")
