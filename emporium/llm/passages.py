"""Find passages that stand earlier in a corpus, by seed and extend, and remove them.

Each run of ``length`` words is led by the run of ``SEED`` words in it with the smallest
hash, its anchor, so equal runs have equal anchors.  Neighbouring runs with one anchor
form a piece.  Documents are joined on the anchors: pieces with equal anchors may match
as a whole, or only up to some word on either side, which the hashes of their single
runs tell.  Matches that continue each other in both documents are joined into the
longest passages, which have ``length`` words at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.arrow import bounded, ranges
from emporium.llm.common import staged, text_of, with_group
from emporium.llm.ngram_table import Strings
from emporium.llm.rolling import places_of_least, rolling
from emporium.llm.spaced import NOT_SPACE, spaced_words
from emporium.llm.words import mix

SEED = 6  # words
_BATCH = 1 << 20


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts, cuts = spaced_words(texts, NOT_SPACE)
    return Strings(data, starts[:-1], np.diff(starts) - 1).hashes(), cuts


def pieces(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """For each piece of a batch: its text, the hashes of its anchor and of all its words,
    its first run's place in the text, and how many runs it has."""
    words, cuts = _word_hashes(texts)
    seeds, runs = rolling(words, SEED), rolling(words, length)
    at = ranges(cuts[:-1], np.maximum(np.diff(cuts) - length + 1, 0))
    anchor = places_of_least(seeds, length - SEED + 1)[at]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(at)])
    size = np.diff(np.append(first, len(at)))
    text = np.searchsorted(cuts, at[first], side="right") - 1
    # A piece is shorter than two runs, so its first and its last one cover it.
    content = mix(mix(runs[at[first]]) + runs[at[first + size - 1]] + size.astype(np.uint64))
    return text, seeds[anchor[first]].view(np.int64), content.view(np.int64), (at[first] - cuts[text]).astype(np.int32), size.astype(np.int32)


def _cut(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", _BATCH):
            text, *found = pieces(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(text)) for c in ("doc_id", "key")), *map(pa.array, found)],
                                             ["doc_id", "key", "anchor", "piece", "first", "size"])

    return texts.mapInArrow(cut, f"{_row(texts)}, anchor long, piece long, first int, size int")


def _row(texts: DataFrame) -> str:
    return f"doc_id {dict(texts.dtypes)['doc_id']}, key int"


def _single_runs(texts: DataFrame, length: int) -> DataFrame:
    """Place and hash of every run of the pieces listed in ``wanted``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", _BATCH):
            words, cuts = _word_hashes(batch.column("text"))
            wanted = batch.column("wanted")
            text = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted))
            anchor, first, size = (wanted.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "first", "size"))
            first, text, anchor = ranges(first.astype(np.int64), size.astype(np.int64)), np.repeat(text, size), np.repeat(anchor, size)
            run = rolling(words, length)[cuts[text] + first].view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(text)) for c in ("doc_id", "key")),
                                              *map(pa.array, (anchor, run, first.astype(np.int32)))], ["doc_id", "key", "anchor", "run", "first"])

    return texts.mapInArrow(hashed, f"{_row(texts)}, anchor long, run long, first int")


def _matches(texts: DataFrame, length: int) -> DataFrame:
    """Runs of words that stand earlier, too: ``first``, their number ``size``, and the
    place ``of`` where the first of them stands first."""
    place = F.struct("doc_id", "key", "first")
    cut = staged(_cut(texts, length), "pieces")
    shared = staged(cut.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "shared-anchors")
    cut = staged(with_group(cut, shared, ["anchor"]).drop("n"), "shared-pieces")
    kinds = staged(cut.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(place).alias("of"), F.first("size").alias("size")), "kinds")
    whole = with_group(cut, kinds.filter("n > 1").drop("size"), ["anchor", "piece"]).filter(place != F.col("of"))

    # Where pieces of one anchor differ, some of their runs may still be equal.
    several = staged(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "open-anchors")
    wanted = (with_group(kinds, several, ["anchor"], "kinds").groupBy("of.doc_id", "of.key")
              .agg(F.collect_list(F.struct("anchor", "of.first", "size")).alias("wanted")).toDF("wanted_id", "wanted_key", "wanted"))
    fetched = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("key") == F.col("wanted_key")))
    runs = staged(_single_runs(fetched.select("doc_id", "key", "text", "wanted"), length), "runs")
    equal = staged(runs.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(place).alias("of")).filter("n > 1"), "equal-runs")
    partly = with_group(runs, equal, ["anchor", "run"]).filter(place != F.col("of")).withColumn("size", F.lit(1))
    columns = "doc_id", "key", "first", "size", "of"
    # The first piece of its kind is only in ``partly``; others are in ``whole``.
    return whole.select(*columns).unionByName(partly.select(*columns))


def _keyed(docs: DataFrame) -> DataFrame:
    """Id and text, with a hash to tell texts of one id apart."""
    return docs.select("doc_id", text_of().alias("text")).withColumn("key", F.hash("text"))


def repeated_passages(docs: DataFrame, *, length: int = 20) -> DataFrame:
    """``doc_id``, ``key`` (a hash of the text) and ``passages`` of each document that repeats
    earlier words: the longest runs of words, ``start`` to ``end`` (exclusive), that also stand
    from word ``of.first`` on in the document ``of.doc_id``.

    Earlier means a smaller ``doc_id``, null first, or a place further up.  Texts that share
    an id are ordered by their hash.  Words are parted by ASCII white space alone."""
    found = (_matches(_keyed(docs), length).repartition("doc_id", "key")
             .dropDuplicates(["doc_id", "key", "first"]))  # repeated rows find everything twice
    row = Window.partitionBy("doc_id", "key").orderBy("first")
    shift = F.col("of.first") - F.col("first")
    went_on = ((F.lag(F.col("first") + F.col("size")).over(row) == F.col("first")) & (F.lag(shift).over(row) == shift)
               & (F.lag(F.struct("of.doc_id", "of.key")).over(row) == F.struct("of.doc_id", "of.key")))
    numbered = found.withColumn("new", F.when(went_on, 0).otherwise(1)).withColumn("passage", F.sum("new").over(row))
    passages = numbered.groupBy("doc_id", "key", "passage").agg(
        F.min("first").alias("start"), (F.max(F.col("first") + F.col("size")) + (length - 1)).alias("end"), F.min("of").alias("of"))
    return passages.groupBy("doc_id", "key").agg(F.sort_array(F.collect_list(F.struct(
        "start", "end", F.struct("of.doc_id", "of.first").alias("of")))).alias("passages"))


def without_passages(docs: DataFrame, *, length: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by spaces, for
    each row of ``docs``: what ``repeated_passages`` finds is removed, judged on the input.

    Null texts have no words.  Rows equal in id and text count as one document."""
    texts = _keyed(docs)
    found = repeated_passages(docs, length=length).toDF("found_id", "found_key", "passages")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", _BATCH):
            data, starts, cuts = spaced_words(batch.column("text"), NOT_SPACE)
            passages = batch.column("passages")
            text = np.repeat(np.arange(len(passages)), pc.fill_null(pc.list_value_length(passages), 0))
            edges = np.zeros(len(starts), np.int64)
            for end, step in (("start", 1), ("end", -1)):
                np.add.at(edges, cuts[text] + passages.flatten().field(end).to_numpy(zero_copy_only=False), step)
            stays = np.cumsum(edges)[:-1] == 0
            kept, sizes = data[np.repeat(stays, np.diff(starts))].tobytes(), np.where(stays, np.diff(starts), 0)
            ends = np.concatenate([[0], np.cumsum(sizes)])[cuts]
            words, left = np.diff(cuts), np.diff(np.concatenate([[0], np.cumsum(stays)])[cuts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(words - left),
                 pa.array([kept[a:max(a, b - 1)] for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key")), "left")
    return joined.select("doc_id", "text", "passages").mapInArrow(
        remove, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, n_removed long, kept string")
