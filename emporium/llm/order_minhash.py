"""Find near copies by order MinHash.

A sketch keeps the few pairs of neighbouring words with the smallest hashes, repeats
told apart, in the order in which the text has them.  So it is likely to agree between
texts that differ by few edits, and unlikely between texts that only share phrases or
hold them in another order.  Texts with an equal sketch are candidates; an alignment
within a band decides: words that both texts hold in the same order, as a share of all
words of the two.  In short texts one word more or less changes most sketches, so these
get further ones that similar texts always share.

Exact copies are joined first and count as one text.  In a group of candidates
every text is compared with the most connected one, its leader, which also tells the
words that only one of the two holds.  For texts that this leaves in other classes,
those few words are enough to find which other members they resemble; no text is read
again but for the pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow import bounded
from emporium.llm.common import perhaps_among, staged, text_of
from emporium.llm.components import components
from emporium.llm.words import mix, numbered, shingles, word_hashes


def _numbered_runs(words: np.ndarray, cuts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``k`` words of all texts, repeats told apart."""
    runs, cuts = shingles(words, cuts, k)
    return numbered(runs, cuts), cuts


def sketches(runs: np.ndarray, count: int, depth: int) -> np.ndarray:
    """``count`` sketches of one text: of ``depth`` smallest runs each, in order."""
    out, step = np.empty(count, np.uint64), max(1, (1 << 20) // len(runs))
    depth = min(depth, len(runs))
    for low in range(0, count, step):
        seeds = mix(np.arange(low + 1, min(low + step, count) + 1, dtype=np.uint64))
        hashes = (runs[None, :] ^ seeds[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        least = np.sort(np.argpartition(hashes, depth - 1, axis=1)[:, :depth], axis=1)
        total = seeds
        for place in range(depth):
            total = mix(total + runs[least[:, place]])
        out[low:low + step] = total
    return out


@cache
def _choices(count: int, depth: int) -> np.ndarray:
    return np.array(list(combinations(range(count), depth)))


def sure_sketches(words: np.ndarray, least: float, depth: int = 4) -> np.ndarray:
    """Sketches of one text, of which any text with a similarity of ``least`` has one, too.

    Of the words shared, the ``depth`` with the smallest hashes are among the first of
    either text, as few other words can come before them.  Every choice of ``depth`` of
    these first words is a sketch, whatever their order in the text.  Where texts share
    fewer words, so many are chosen as the shorter of the two must share."""
    must = lambda size: max(1, ceil(least * size - 1e-9))
    shared, order, found = must(len(words)), np.argsort(words), []
    for size in range(min(depth, must(shared)), min(depth, shared) + 1):
        first = words[order[:len(words) - shared + size]]
        chosen = first[_choices(len(first), size)]
        total = np.full(len(chosen), size, np.uint64)
        for place in range(size):
            total = mix(total + chosen[:, place])
        found.append(total)
    return np.concatenate(found)


def aligned(a: list[int], b: list[int], band: int) -> int:
    """The most words of ``a`` that ``b`` holds in the same order, at most about ``band``
    places apart.

    A bit for each word of ``a`` within the band says whether the alignment grows there;
    one addition brings all of them up to date with the next word of ``b``."""
    low = high = state = count = 0
    step = max(band, 64)
    for start in range(0, len(b), step):
        begin, end = min(max(start - band, 0), len(a)), min(start + step + band, len(a))
        passed = begin - low
        count += passed - (state & ((1 << passed) - 1)).bit_count()
        full = (1 << (end - begin)) - 1
        state = state >> passed | full ^ ((1 << (high - begin)) - 1)
        low, high, places = begin, end, {}
        for i, word in enumerate(a[begin:end]):
            places[word] = places.get(word, 0) | 1 << i
        for word in b[start:start + step]:
            if word in places:
                met = state & places[word]
                state = (state + met | state - met) & full
    return count + high - low - state.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Words aligned over all words of two texts; 0 where the texts can't reach
    ``least``.  Such texts differ by so few words that places beyond a band never align."""
    if min(len(a), len(b)) < least * max(len(a), len(b)) - 1e-9 or not len(a):
        return 0.0
    band = int((len(a) + len(b)) * (1 - least) / (1 + least) + 1e-9) + 1
    found = aligned(a.tolist(), b.tolist(), band)
    return found / (len(a) + len(b) - found)


def _sketched(texts: DataFrame, count: int, depth: int, least: float, short: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 18):
            words, cuts = word_hashes(batch.column("text"))
            pairs, ends = _numbered_runs(words, cuts, 2)
            words = numbered(words, cuts)
            found = []
            for a, b, x, y in zip(cuts, cuts[1:], ends, ends[1:]):
                own = [sketches(pairs[x:y], count, depth)] if y - x >= depth else []
                own += [sure_sketches(words[a:b], least)] if 0 < b - a <= short else []
                found.append(np.concatenate(own).view(np.int64) if own else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "content", "sketches"])

    return texts.mapInArrow(sketch, "doc_id long, content binary, sketches array<long>")


def _compared(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the number of ``words`` of ``a``, their ``likeness``
    and the words that only one of them holds (``apart``)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 18):
            (one, cut), (two, end) = (word_hashes(batch.column(c)) for c in ("text", "other"))
            likeness = [similarity(one[cut[i]:cut[i + 1]], two[end[i]:end[i + 1]], least) for i in range(batch.num_rows)]
            one, two = numbered(one, cut), numbered(two, end)
            apart = [np.setxor1d(one[cut[i]:cut[i + 1]], two[end[i]:end[i + 1]], assume_unique=True).view(np.int64) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(np.diff(cut)), pa.array(likeness, pa.float64()), pa.array(apart, pa.list_(pa.int64()))],
                ["a", "b", "words", "likeness", "apart"])

    other = texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
    return (pairs.join(other, "b").join(texts.select(F.col("node").alias("a"), "text"), "a")
            .select("a", "b", "text", "other").mapInArrow(compare, "a long, b long, words long, likeness double, apart array<long>"))


def near_copies(docs: DataFrame, *, least: float = 0.8, count: int = 40, depth: int = 4, short: int = 24) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``content`` (hash of the text), ``class_id``
    (the smallest ``doc_id`` of its class), ``links`` (other distinct texts found
    similar) and ``kept``, true for one text of the class.

    Texts are similar where at least ``least`` of all their words are shared in order; a
    class joins all that similar texts connect.  Words are compared in lower case, without
    punctuation.  Null texts are empty, and texts without a word only equal exact copies.
    Rows with a null ``doc_id`` take part, and the class of such rows alone has a null id.
    Two texts of at most ``short`` words are never missed.  Of long pairs at 0.8 with
    single words changed, about 4 of 10,000 share none of 40 sketches of 4 pairs."""
    texts = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5(text_of())).alias("content"), text_of().alias("text"))
    known = staged(_sketched(texts, count, depth, least, short), "sketches")
    nodes = staged(known.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("sketches").alias("sketches"))
        .withColumn("node", F.xxhash64("content")), "texts")
    entries = nodes.select("node", F.explode("sketches").alias("value"))
    shared = staged(entries.groupBy("value").agg(F.count("*").alias("size")).filter("size > 1"), "shared-sketches")
    members = staged(perhaps_among(entries, "value", shared, "value").join(shared, "value"), "candidates")
    centre = members.groupBy("node").agg(F.sum("size").alias("degree"))
    leaders = members.join(centre, "node").groupBy("value").agg(
        F.max(F.struct("degree", "node")).alias("leader")).select("value", F.col("leader.node").alias("b"))
    pairs = staged(members.join(leaders, "value").filter(F.col("node") != F.col("b"))
                   .select(F.col("node").alias("a"), "b").distinct(), "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "wanted")
    # One row per text that is to be compared, however many copies it has.
    own = staged(perhaps_among(texts.select(F.xxhash64("content").alias("node"), "text"), "node", wanted, "wanted").join(
        wanted, F.col("node") == F.col("wanted")).dropDuplicates(["node"]).select("node", "text"), "compared-texts")
    found = staged(_compared(pairs, own, least), "likeness")
    first = staged(components(found.filter(F.col("likeness") >= least)), "classes")

    rest = staged(_left_over(found, first, least), "pairs")
    links = staged(found.unionByName(_compared(rest, own, least)).filter(F.col("likeness") >= least)
                   .select("a", "b").distinct(), "links-found")
    classes = components(links)
    degrees = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("links"))
    rooted = staged(nodes.join(classes, "node", "left").join(degrees, F.col("node") == F.col("a"), "left")
                    .select("content", "first_id", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links")), "rooted")
    ids = rooted.groupBy("root").agg(F.min(F.struct("first_id", "content")).alias("head"))
    kept = F.col("doc_id").eqNullSafe(F.col("head.first_id")) & (F.col("content") == F.col("head.content"))
    return known.select("doc_id", "content").join(rooted.join(ids, "root"), "content").select(
        "doc_id", "content", F.col("head.first_id").alias("class_id"), F.col("links").cast("long"), kept.alias("kept"))


def _left_over(found: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs that the comparison with leaders leaves open: texts outside their leader's
    class, with texts of other classes under the same leader that share enough words.

    Two texts differ in the words in which just one of them differs from the leader.
    At most ``(1 - least) / (1 + least)`` of the words of both may do so."""
    label = classes.select(F.col("node").alias("n"), "root")
    placed = staged(
        found.join(label, F.col("a") == F.col("n"), "left").withColumn("class", F.coalesce("root", "a")).drop("n", "root")
        .join(label, F.col("b") == F.col("n"), "left").withColumn("main", F.coalesce("root", "b"))
        .select("a", "b", "words", "apart", F.size("apart").alias("n_apart"), "class", (F.col("class") != F.col("main")).alias("outside")), "placed")
    outside = placed.filter("outside").select(*[F.col(c).alias(f"o_{c}") for c in placed.columns])
    most = (F.col("words") + F.col("o_words")) * ((1 - least) / (1 + least)) + 1e-6
    differ = F.col("n_apart") + F.col("o_n_apart") - 2 * F.size(F.array_intersect("apart", "o_apart"))
    return (outside.join(placed, (F.col("o_b") == F.col("b")) & (F.col("o_class") != F.col("class"))
                         & (~F.col("outside") | (F.col("o_a") < F.col("a")))
                         & (F.abs(F.col("n_apart") - F.col("o_n_apart")) <= most) & (differ <= most))
            .select(F.col("o_a").alias("a"), F.col("a").alias("b")).distinct())
