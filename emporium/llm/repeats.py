"""Remove long byte strings that occur more than once in a corpus.

Each 200-byte string is led by the 32 bytes in it with the smallest hash, its
anchor, so equal strings have equal anchors.  Neighbouring strings with one anchor
form a piece of text.  Pieces whose anchor is unique are done.  Equal pieces repeat
as a whole and are counted, not compared, so copies cost no more than their number.
The distinct pieces of each other anchor come together in a shard, where a suffix
array (``suffixes``) finds the strings that they share.  An anchor with more pieces
than a shard should hold, such as one at the edge of a passage that many documents
quote, has its strings counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow import bounded, text_bytes
from emporium.llm.common import staged, text_of
from emporium.llm.suffixes import repeated_starts
from emporium.llm.words import mix

ANCHOR = 32  # bytes
_FACTOR = 0x9E3779B97F4A7C15
_PIECE = "struct<anchor:long,piece:long,first:int,last:int>"


def _doubled(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every run of ``size`` values, by runs of doubling length."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = join(values[:len(values) - step], values[step:], have, step)
        have += step
    return values


def _powers(factor: int, count: int) -> np.ndarray:
    values = np.full(count, factor, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, and first and last start of the strings, for each
    piece of one text of at least ``length`` bytes."""
    values = mix(np.arange(1, 257, dtype=np.uint64))[data] * _powers(_FACTOR, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    back = _powers(pow(_FACTOR, -1, 1 << 64), len(data))

    def content(first: np.ndarray, last: np.ndarray) -> np.ndarray:  # hash of data[first:last]
        return mix((sums[last] - sums[first]) * back[first] + (last - first).astype(np.uint64))

    at = np.arange(len(data) - ANCHOR + 1)
    hashes = content(at, at + ANCHOR)
    # The upper bits hold the hash and the lower ones the place, so that the least
    # value names the first of equal anchors.
    width = np.uint64(max(24, int(len(data)).bit_length()))
    keyed = (hashes >> width << width) | at.astype(np.uint64)
    least = _doubled(keyed, length - ANCHOR + 1, lambda a, b, *_: np.minimum(a, b))
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) - 1
    anchor = hashes[(least[first] & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)]
    return anchor.view(np.int64), content(first, last + length).view(np.int64), first.astype(np.int32), last.astype(np.int32)


def _cut(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            data, ends = text_bytes(batch.column("text"))
            found = [pieces(data[a:b], length) if b - a >= length else None for a, b in zip(ends, ends[1:])]
            offsets = np.concatenate([[0], np.cumsum([0 if f is None else len(f[0]) for f in found])]).astype(np.int32)
            parts = [f for f in found if f is not None]
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)] if parts else [
                pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["anchor", "piece", "first", "last"]))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), listed], ["row_key", "pieces"])

    return texts.select("row_key", "text").mapInArrow(cut, f"row_key binary, pieces array<{_PIECE}>")


def _compared(shards: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Of each distinct piece the starts, counted from its own, of runs of repeated
    strings, as ``runs``.  ``shards`` has the pieces of an anchor side by side."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def finish() -> pa.RecordBatch:
            runs = []
            for again in repeated_starts([h[2] for h in held], length):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], again.astype(np.int8), [0]])))
                runs.append([{"low": int(a), "high": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])])
            kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            return pa.RecordBatch.from_arrays([pa.array([h[0] for h in held]), pa.array([h[1] for h in held]), pa.array(runs, kind)],
                                              ["anchor", "piece", "runs"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "content"))):
                if size >= shard_bytes and held[-1][0] != row[0]:
                    yield finish()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield finish()

    return shards.mapInArrow(compare, "anchor long, piece long, runs array<struct<low:int,high:int>>")


def _counted(crowded: DataFrame, length: int) -> DataFrame:
    """What ``_compared`` finds, for anchors with any number of pieces: their strings
    are dealt out by hash and counted."""
    strings = crowded.select("anchor", "piece", F.explode(F.transform(
        F.sequence(F.lit(0), F.octet_length("content") - length),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.substring("content", i + 1, F.lit(length))).alias("string")))).alias("s")
    ).select("anchor", "piece", "s.*")
    twice = strings.groupBy(F.col("string").alias("twice")).agg(F.count("*").alias("n")).filter("n > 1")
    return (strings.join(twice, F.col("string") == F.col("twice"), "left_semi").groupBy("anchor", "piece")
            .agg(F.collect_list(F.struct(F.col("at").alias("low"), F.col("at").alias("high"))).alias("runs")))


def repeated_spans(texts: DataFrame, *, length: int = 200, shard_bytes: int = 1 << 20, crowd: int = 5000) -> DataFrame:
    """``row_key`` and ``spans``: unsorted byte ranges (``low``, ``high``) of ``text``
    covered by strings of ``length`` bytes that also start elsewhere."""
    cut = staged(_cut(texts, length), "pieces").select("row_key", F.explode("pieces").alias("p")).select("row_key", "p.*")
    shared = cut.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("anchor").alias("shared_anchor"))
    cut = staged(cut.join(shared, F.col("anchor") == F.col("shared_anchor"), "left_semi"), "shared-pieces")
    kinds = staged(cut.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "first", "last")).alias("at")), "distinct-pieces")
    open_ = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select(F.col("anchor").alias("open_anchor"), (F.col("kinds") > crowd).alias("crowded"))
    wanted = (kinds.join(open_, F.col("anchor") == F.col("open_anchor"))
              .groupBy("at.row_key").agg(F.collect_list(F.struct("anchor", "piece", "crowded", "at.first", "at.last")).alias("wanted"))
              .withColumnRenamed("row_key", "wanted_key"))
    content = F.encode("text", "utf-8")
    fetched = staged(texts.join(wanted, F.col("row_key") == F.col("wanted_key")).withColumn("text", content)
               .select("text", F.explode("wanted").alias("w"))
               .select("w.anchor", "w.piece", "w.crowded", F.expr(
                   f"substring(text, w.first + 1, w.last - w.first + {length})").alias("content")), "open-pieces")
    shards = fetched.filter("not crowded").repartition("anchor").sortWithinPartitions("anchor", "piece")
    partly = staged(_compared(shards, length, shard_bytes).filter("size(runs) > 0")
                    .unionByName(_counted(fetched.filter("crowded"), length)), "compared-pieces")
    whole = kinds.filter("n > 1").select("anchor", "piece", F.expr(
        "array(named_struct('low', 0, 'high', at.last - at.first))").alias("runs"))
    runs = whole.unionByName(partly).groupBy("anchor", "piece").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return (cut.join(runs, ["anchor", "piece"]).select("row_key", "first", F.explode("runs").alias("r"))
            .groupBy("row_key").agg(F.collect_list(F.struct(
                (F.col("first") + F.col("r.low")).alias("low"), (F.col("first") + F.col("r.high") + length).alias("high"))).alias("spans")))


def without_repeats(docs: DataFrame, *, length: int = 200, **settings) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the other bytes in order, for each row of ``docs``.

    A byte goes if a string of ``length`` bytes that covers it also starts elsewhere,
    in the same document or another; strings are judged on the input.  Null texts are
    empty; repeated rows are documents of their own and repeat each other.  What is
    kept may cut a character in two, hence bytes."""
    texts = docs.select(F.col("doc_id"), text_of().alias("text")).withColumn(
        "row_key", F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text"))))
    spans = repeated_spans(texts, length=length, **settings).withColumnRenamed("row_key", "span_key")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for end, step in (("low", 1), ("high", -1)):
                    np.add.at(edges, [s[end] for s in found or ()], step)
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int(np.sum(np.diff(gone, prepend=False) & gone)), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, F.col("row_key") == F.col("span_key"), "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary"))
