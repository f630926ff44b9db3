"""Mix sources to target weights by Sainte-Lague apportionment.

Every source is cut into blocks of nearly equal word count.  Blocks are seats:
sources win them by highest quotients, weight / (2 * seats won + 1), and each
source's seats are then apportioned to its shards in the same way, so that a
shard knows an exact integer quota before any text is picked.  Within a shard
documents lie in a seeded order, and evenly spaced blocks with a seeded start
fill the quota.  Which part of a document is taken follows from its position
alone, so picking needs no list of blocks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import WORD, staged, text_of

PIECE = WORD + r"[\x20\x09-\x0D]*"  # a word with the white space after it


def apportion(weights, seats: int, caps) -> np.ndarray:
    """Sainte-Lague seats per party: each seat goes to the highest quotient
    weight / (2 * won + 1) among parties below their cap, ties to the first.

    All quotients above some level are granted at once, where the level is
    found by bisection; the few seats that remain are awarded one by one."""
    w, caps = np.asarray(weights, dtype=float), np.asarray(caps, dtype=np.int64)
    caps = np.where(w > 0, caps, 0)
    seats = int(min(seats, caps.sum()))
    if seats <= 0:
        return np.zeros(len(w), dtype=np.int64)

    def won(level: float) -> np.ndarray:
        return np.minimum(caps, np.minimum(w / level / 2 + 0.5, 2.0 ** 62).astype(np.int64))

    low, high = w[w > 0].min() / (4.0 * seats + 4 * caps.max() + 4), w.max() * 2
    for _ in range(200):
        level = (low * high) ** 0.5
        if won(level).sum() <= seats:
            high = level
        else:
            low = level
    quota = won(high)
    queue = [(-w[i] / (2 * quota[i] + 1), i) for i in np.flatnonzero(quota < caps)]
    heapq.heapify(queue)
    for _ in range(seats - int(quota.sum())):
        _, i = heapq.heappop(queue)
        quota[i] += 1
        if quota[i] < caps[i]:
            heapq.heappush(queue, (-w[i] / (2 * quota[i] + 1), i))
    return quota


def source_targets(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Words wanted of each source: the total shared by weight, no source above
    ``max_repeats`` times its own size; what is cut off is shared anew."""
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def _shard_quotas(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apportion one source's seats to its shards (about the square root of its
    documents, so a small group)."""
    pdf = pdf.sort_values("shard", ignore_index=True)
    ratio = pdf.ratio.iloc[0]
    caps = np.ceil(pdf.max_repeats.iloc[0] * pdf.blocks.to_numpy())
    pdf["quota"] = apportion(pdf.blocks * ratio, round(ratio * int(pdf.blocks.sum())), caps)
    return pdf[["source_no", "shard", "shard_words", "block", "blocks", "quota"]]


def _taken_before(position: str) -> str:
    """SQL for the words of picked blocks that lie before a word position: of
    ``blocks`` blocks, ``rest`` are picked at even distances from ``first``."""
    i = f"(({position}) div block)"
    picked = lambda k: f"(({k} * rest + first) div blocks)"
    return (f"({picked(i)} * block + ({picked(f'({i} + 1)')} - {picked(i)})"
            f" * (({position}) - {i} * block))")


def plan_mix(docs: DataFrame, *, weights=(5, 2, 1), max_repeats: int = 3,
             block_words: int = 64, seed: int = 17, max_sources: int = 100_000) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Sources in code-point
    order, null last, take ``weights`` in turn.  The result keeps each row of
    ``docs`` in the struct ``row`` and adds ``size``, ``source_size``,
    ``target``, ``taken``, and what places the document among the blocks.  A
    null text has size 0 and nothing of it is taken; repeated rows count as
    documents of their own; an empty table gives an empty result.  A list of
    more than ``max_sources`` sources is refused: a mix is stated per source.
    """
    sized = staged(docs.select(
        F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("place"),
        F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size")), "mix-sizes")
    found = (sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
             .limit(max_sources + 1).collect())
    if len(found) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    own = [float(weights[i % len(weights)]) for i in range(len(found))]
    targets = source_targets([r.words for r in found], own, max_repeats)
    blocks = [-(-r.words // block_words) for r in found]
    seats = apportion(targets, round(sum(targets) / block_words), [max_repeats * b for b in blocks])
    sources = F.broadcast(docs.sparkSession.createDataFrame(
        [(i, r.source, r.words, t, int(q) / b if b else 0.0, int(np.ceil(r.docs ** 0.5)))
         for i, (r, t, b, q) in enumerate(zip(found, targets, blocks, seats))],
        "source_no int, name string, source_size long, target double, ratio double, shards int"))
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("shard", F.pmod("place", "shards").cast("int")))

    quotas = (placed.groupBy("source_no", "shard")
              .agg(F.sum("size").alias("shard_words"), F.first("ratio").alias("ratio"))
              .filter("shard_words > 0")
              .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("shard_words") / block_words)).cast("long"))
              .withColumn("block", F.expr("(shard_words + blocks - 1) div blocks"))
              .withColumn("blocks", F.expr("(shard_words + block - 1) div block"))
              .withColumn("max_repeats", F.lit(max_repeats))
              .groupBy("source_no").applyInPandas(
                  _shard_quotas, "source_no int, shard int, shard_words long, block long, blocks long, quota long"))
    order = Window.partitionBy("source_no", "shard").orderBy("place", "row.doc_id", "size")
    return (placed.join(quotas, ["source_no", "shard"], "left")
            .withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .withColumn("copies", F.expr("coalesce(quota div blocks, 0)"))
            .withColumn("rest", F.expr("quota % blocks"))
            .withColumn("first", F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), "blocks"))
            .withColumn("part", F.expr(f"coalesce({_taken_before('start + size')} - {_taken_before('start')}, 0)"))
            .withColumn("taken", F.expr("copies * size + part")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the columns of ``docs``: every document as often as
    whole copies are taken, and once more with only the picked words (and the
    white space after them) where a part is taken."""
    plan = plan_mix(docs, **settings)
    pieces = F.regexp_extract_all(text_of("row.text"), F.lit(PIECE), F.lit(0))
    block = lambda k: F.floor((F.col("start") + k) / F.col("block"))
    picked = lambda i: F.floor((i * F.col("rest") + F.col("first")) / F.col("blocks"))
    chosen = F.filter(pieces, lambda _, k: picked(block(k) + 1) > picked(block(k)))
    part = F.when(F.col("part") == F.col("size"), F.col("row.text")).otherwise(F.array_join(chosen, ""))
    copies = F.concat(F.array_repeat(F.col("row.text"), F.col("copies").cast("int")),
                      F.when(F.col("part") > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    return (plan.select("row", F.explode(copies).alias("mixed_text"))
            .select(*[F.col("mixed_text").alias(c) if c == "text" else F.col(f"row.`{c}`")
                      for c in docs.columns]))
