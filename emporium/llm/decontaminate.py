"""Find benchmark items inside documents, by SimHash over item-sized windows.

Every window of a document that has the length of some item gets a 64-bit SimHash
of its words, which is held against those of all items of that length.  Texts at the
limit differ in about ten bits, and 24 are allowed.  For these the exact similarity of runs of
five words, weighted by how often each occurs, decides.  A window with too few runs
from any item can't reach the limit and needs no fingerprint.  Items longer than the
document are compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emporium.llm.arrow import bounded
from emporium.llm.common import staged
from emporium.llm.words import numbered, shingles, word_hashes

RADIUS = 24  # bits of 64 in which fingerprints of similar texts may differ
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprints(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of ``sizes`` words from each of ``starts``."""
    out, step = np.empty(len(starts), np.uint64), 4096
    order = np.argsort(starts, kind="stable")
    low = 0
    while low < len(order):  # so many words at a time, for long documents
        base = starts[order[low]]
        high = int(np.searchsorted(starts[order], base + step))
        own = order[low:high]
        part = words[base:int((starts[own] + sizes[own]).max())]
        bits = np.where(part[:, None] & _BITS, 1, -1)
        sums = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0)])
        at = starts[own] - base
        out[own] = ((sums[at + sizes[own]] - sums[at]) > 0) @ _BITS
        low = high
    return out


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Runs shared by two texts over all their runs, repeats counted."""
    a, b = (numbered(x, np.array([0, len(x)])) for x in (a, b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


class ItemIndex:
    """Items of at least ``k`` words (or, for smaller ``k``, of exactly ``k``)."""

    def __init__(self, ids: list, words: list[np.ndarray], k: int, least: float):
        self.ids, self.k, self.least = ids, k, least
        self.sizes = np.array([len(w) for w in words])
        self.runs = [np.sort(shingles(w, np.array([0, len(w)]), k)[0]) for w in words]
        self.known = np.unique(np.concatenate(self.runs))
        self.prints = np.array([fingerprints(w, np.array([0]), np.array([len(w)]))[0] for w in words])

    def near(self, prints: np.ndarray, sizes: np.ndarray, whole: int) -> Iterator[tuple[int, int]]:
        """Windows and the items within the radius that are as long, or longer where
        the window is a whole document of ``whole`` words."""
        for size in np.unique(sizes):
            windows = np.flatnonzero(sizes == size)
            items = np.flatnonzero(self.sizes >= size if size == whole else self.sizes == size)
            for low in range(0, len(items), 4096):
                part = items[low:low + 4096]
                close = np.bitwise_count(prints[windows, None] ^ self.prints[part]) <= RADIUS
                for window, item in zip(*np.nonzero(close)):
                    yield windows[window], part[item]

    def search(self, words: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        """Item, similarity, start and length in words of the best window of each
        item that reaches the limit.  ``hits``: which runs are some item's."""
        before = np.concatenate([[0], np.cumsum(hits)])
        starts, sizes = [], []
        for size in np.unique(self.sizes[self.sizes <= len(words)]):
            width = size - self.k + 1  # similarity s needs 2s / (1 + s) of a window's runs
            enough = np.flatnonzero(before[width:] - before[:-width] >= 2 * self.least / (1 + self.least) * width - 1e-9)
            starts.append(enough)
            sizes.append(np.full(len(enough), size))
        longer = self.sizes[self.sizes > len(words)]
        if len(longer) and len(words) not in self.sizes:  # else listed, as a longer item needs more runs
            both = len(runs) + longer.min() - self.k + 1
            if before[-1] >= self.least / (1 + self.least) * both - 1e-9:
                starts.append(np.array([0]))
                sizes.append(np.array([len(words)]))
        if not starts or not sum(map(len, starts)):
            return
        starts, sizes, best = np.concatenate(starts), np.concatenate(sizes), {}
        for low in range(0, len(starts), 1024):
            own, own_sizes = starts[low:low + 1024], sizes[low:low + 1024]
            for window, item in self.near(fingerprints(words, own, own_sizes), own_sizes, len(words)):
                start, size = int(own[window]), int(own_sizes[window])
                part, known = runs[start:start + size - self.k + 1], self.runs[item]
                shared = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
                if np.count_nonzero(shared) < self.least * len(part) - 1e-9:
                    continue  # most fingerprints within the radius are near by chance
                alike = weighted_similarity(part, known)
                best[item] = max(best.get(item, (0.0, 0)), (alike, -start))
        for item, (alike, start) in sorted(best.items()):
            if alike >= self.least:
                yield self.ids[item], alike, -start, int(min(self.sizes[item], len(words)))


def item_indexes(items: list[Row], k: int, least: float) -> list[ItemIndex]:
    hashes, cuts = word_hashes(pa.array([r.text for r in items], pa.string()))
    words = [hashes[a:b] for a, b in zip(cuts, cuts[1:])]
    found = []
    for size in range(1, k + 1):
        own = [i for i, w in enumerate(words) if min(len(w), k) == size]
        if own:
            found.append(ItemIndex([items[i].item_id for i in own], [words[i] for i in own], size, least))
    return found


def find_items(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8, k: int = 5,
               block_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, and ``start`` and ``n_words`` of the
    most similar window, for each document and item whose similarity reaches
    ``least``.

    Items are searched in blocks of about ``block_bytes``, each sent to all tasks in
    turn.  Words are compared in lower case without punctuation.  An item of fewer
    than ``k`` words must occur whole; null texts and items without a word match
    nothing; repeated items count once; each row of ``docs`` is searched on its own."""
    items = staged(benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null").distinct(), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    schema = f"doc_id long, item_id {dict(benchmark.dtypes)['item_id']}, similarity double, start long, n_words long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        indexes = item_indexes(own, k, least)
        if indexes:
            found = found.unionByName(texts.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(indexes)), schema))
    return found


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "similarity", "start", "n_words"]
        for batch in bounded(batches, "text", 1 << 20):
            words, cuts = word_hashes(batch.column("text"))
            rows = []
            for index in shared.value:
                runs, ends = shingles(words, cuts, index.k)
                hits = index.known[np.minimum(np.searchsorted(index.known, runs), len(index.known) - 1)] == runs
                for i in np.unique(np.searchsorted(ends, np.flatnonzero(hits), side="right") - 1):
                    own = slice(ends[i], ends[i + 1])
                    for found in index.search(words[cuts[i]:cuts[i + 1]], runs[own], hits[own]):
                        rows.append((batch.column("doc_id")[i].as_py(), *found))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    return search
