"""Draw documents whose words are spread like those of a target collection.

Runs of words are counted in buckets, over all documents and over the target.  A
bucket's gain is the log ratio of its shares in the two, a document's weight the sum
of its gains.  Noise from a hash of the document's id is added, and the highest
sums are drawn: importance resampling without replacement.

Each batch of texts keeps its distinct runs in a hash table (``ngram_table``), so that
buckets are worked out once per run; the slots of all occurrences then pick the gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emporium.functions.running import ranked
from emporium.llm.arrow import bounded
from emporium.llm.common import staged, text_of
from emporium.llm.ngram_table import Strings, intern
from emporium.llm.spaced import ALPHANUMERIC, spaced_words

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Runs:
    """The runs of ``low`` to ``high`` words of a batch of texts, in buckets."""

    def __init__(self, texts: pa.Array, low: int, high: int, buckets: int):
        data, starts, cuts = spaced_words(texts, ALPHANUMERIC)
        self.words = np.diff(cuts)
        begin, size, text = [], [], []
        for n in range(low, high + 1):
            first = np.flatnonzero(np.arange(len(starts) - 1) + n <= np.repeat(cuts[1:], self.words))
            begin.append(starts[first])
            size.append(starts[first + n] - 1 - starts[first])
            text.append(np.searchsorted(cuts, first, side="right") - 1)
        self.text = np.concatenate(text)
        strings = Strings(_LOWER[data], np.concatenate(begin), np.concatenate(size))
        self.slots, holder = intern(strings)
        taken = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(len(holder), np.int64)
        self.bucket[taken] = [crc32(strings[i]) % buckets for i in holder[taken]]

    def counts(self) -> np.ndarray:
        """How many runs lie in each bucket, up to the last one used."""
        times = np.bincount(self.slots, minlength=len(self.bucket))
        return np.bincount(self.bucket, times).astype(np.int64)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values``, one for each bucket, over each text's runs."""
        return np.bincount(self.text, values[self.bucket][self.slots], len(self.words)).astype(np.int64)


def bucket_counts(texts: DataFrame, low: int, high: int, buckets: int) -> np.ndarray:
    """How many runs of words in ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bounded(batches, "text", 2 << 20):
            found = Runs(batch.column("text"), low, high, buckets).counts()
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row per bucket
        total[row.bucket] = row.n
    return total


def gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in all
    text, one run being added to every bucket on both sides."""
    s, t, size = every.astype(float), target.astype(float), len(every)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size))))


def noise(doc_id: str, seed: int) -> Column:
    """Thousandths of Gumbel noise, from the first 32 bits of a hash of seed and id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, *, words: tuple[int, int] = (1, 2), buckets: int = 10_000,
             percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """For each row of ``docs``: its ``doc_id``, ``n_words``, ``n_features`` (runs of
    ``words[0]`` to ``words[1]`` words, repeats counted), ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those of
    the highest scores, and ranked from 1; equal scores go by ``doc_id``, null first.
    The others have no rank.  ``target`` has ``text``.  Words are letters and digits,
    ASCII in lower case, with all other characters beyond ASCII.  Null texts have no
    words and weight 0.  Without any target text, rare words weigh most."""
    low, high = words
    texts = docs.select("doc_id", text_of().alias("text"))
    gain = gains(bucket_counts(texts, low, high, buckets),
                 bucket_counts(target.select(text_of().alias("text")), low, high, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 2 << 20):
            runs = Runs(batch.column("text"), low, high, buckets)
            found = runs.words, runs.per_text(np.ones(buckets)), runs.per_text(shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], names)

    schema = StructType([texts.schema["doc_id"], *[StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]])
    names = schema.names
    scored = staged(texts.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise("doc_id", seed)), "target-weights")
    size = scored.filter(F.col("n_words") >= least_words).count() * percent // 100
    placed = ranked(scored.filter(F.col("n_words") >= least_words), [F.desc("score"), F.asc("doc_id")])
    others = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return placed.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank"))).unionByName(others)


def drawn_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws.  Rows that share an id come together."""
    drawn = resample(docs, target, **settings).filter("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")
