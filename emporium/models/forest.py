"""Random forests for a yes/no label, whose trees all grow in the same passes over the rows.

Rows are binned once, as for boosted trees.  For each level, every partition counts the
labels per tree, node and code; the counts of a tree meet in one task, which splits its
nodes where Gini impurity falls most.  Which rows a tree sees is drawn anew in each pass, so
that nothing is stored per tree and row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.models.boosting import Bins, _blocks

# Takes the number of a partition, the marks of its rows and the number of a tree; gives the
# places of the rows that the tree sees, and how often, or None for once.
Draw = Callable[[int, np.ndarray, int], tuple[np.ndarray, np.ndarray | None]]


@dataclass
class Forest:
    """Full binary trees.  A node sends rows right whose code in ``column`` is from ``low`` to
    ``high``; ``gains`` is how much that helps.  ``chances`` of label 1 are kept per leaf."""
    bins: Bins
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gains: np.ndarray
    chances: np.ndarray

    @classmethod
    def unsplit(cls, bins: Bins, trees: int, depth: int) -> "Forest":
        column, low, high = (np.full((trees, 2 ** depth - 1), x, "int32") for x in (0, 1, 0))
        return cls(bins, column, low, high, np.zeros(column.shape), np.zeros((trees, 2 ** depth)))

    def place(self, tree: int, codes: np.ndarray, rows: np.ndarray, levels: int) -> np.ndarray:
        """The node of each of ``rows`` within a level, from the left."""
        column, low, high = self.column[tree], self.low[tree], self.high[tree]
        node, flat = np.zeros(len(rows), "int32"), codes.reshape(-1)
        for level in range(levels):
            at = node + (2 ** level - 1)
            code = flat.take(column.take(at) * np.int64(codes.shape[1]) + rows)
            node = 2 * node + ((code >= low.take(at)) & (code <= high.take(at)))
        return node

    def importances(self) -> np.ndarray:
        """Share of each encoded column in the gains of a tree, as a mean over the trees."""
        numeric = len(self.bins.edges)
        starts = np.cumsum([numeric, *self.bins.blocks])[:-1]
        first = np.concatenate([np.arange(numeric), starts]).astype("int64")
        slot = first[self.column] + np.where(self.column < numeric, 0, self.low - 1)
        size = numeric + sum(self.bins.blocks)
        shares = [np.bincount(s[g > 0], g[g > 0] / g.sum(), size) for s, g in zip(slot, self.gains) if g.any()]
        total = np.sum(shares, axis=0) if shares else np.ones(size)
        return total / total.sum()

    def probability(self) -> Column:
        """Mean chance of label 1 over all trees, from column ``features``."""
        depth = self.chances.shape[1].bit_length() - 1

        @F.pandas_udf("double")
        def chance(features: pd.Series) -> pd.Series:
            if features.empty:
                return pd.Series([], dtype="float64")
            codes, rows = self.bins.codes(np.stack(features)), np.arange(len(features))
            return pd.Series(sum(c.take(self.place(t, codes, rows, depth)) for t, c in enumerate(self.chances)) / len(self.chances))

        return chance(vector_to_array("features"))


def bootstrap(seed: int) -> Draw:
    """As many rows as there are, drawn with replacement."""
    def draw(part: int, marks: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        times = np.random.default_rng([seed, tree, part]).poisson(1, len(marks))
        rows = np.flatnonzero(times)
        return rows, times.take(rows)
    return draw


def balanced(negatives: int, positives: int, factors: list[int]) -> Draw:
    """All rows of label 1 and as many others, whose marks are their places in a random order.
    Each tree deals the places anew by its factor and takes the first ones."""
    def draw(part: int, marks: np.ndarray, tree: int) -> tuple[np.ndarray, None]:
        return np.flatnonzero((marks < 0) | (marks * factors[tree] % max(negatives, 1) < positives)), None
    return draw


def _asked(bins: Bins, seed: int, tree: int, level: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per binned column the nodes of a level that may ask for it, and for each of them the
    splits allowed: of the encoded columns, a node may ask for the square root of their number."""
    size = len(bins.edges) + sum(bins.blocks)
    keys = np.random.default_rng([seed, tree, level, 1]).random((2 ** level, size), "float32")
    few = int(np.ceil(np.sqrt(size)))
    allowed = keys <= np.partition(keys, few - 1, axis=1)[:, few - 1:few]
    columns = np.split(allowed, np.cumsum([1] * len(bins.edges) + bins.blocks)[:-1], axis=1)
    return [(nodes := np.flatnonzero(c.any(axis=1)), c[nodes]) for c in columns]


def _counts(codes: np.ndarray, ones: np.ndarray, rows: np.ndarray, times: np.ndarray | None, node: np.ndarray, asked: list, bins: Bins,
            nodes: int) -> np.ndarray:
    """How often each binned column, node that may ask for it, code and label occur, in one array."""
    found, label = [], ones.take(rows)
    for own, size, (asking, _) in zip(codes, bins.sizes, asked):
        index = np.full(nodes, -1, "int32")
        index[asking] = np.arange(len(asking))
        at = index.take(node)
        seen = np.flatnonzero(at >= 0)
        cell = (at.take(seen) * size + own.take(rows.take(seen))) * 2 + label.take(seen)
        found.append(np.bincount(cell, None if times is None else times.take(seen), len(asking) * size * 2))
    counts = np.concatenate(found)
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _share(sides: np.ndarray) -> np.ndarray:
    return sides[..., 1] / np.maximum(sides.sum(axis=-1), 1e-300)


def _split(counts: np.ndarray, asked: list, bins: Bins, nodes: int, weights: tuple[float, float]) -> tuple[np.ndarray, ...]:
    """Column, lowest and highest code to the right, gain, and the chances on both sides of
    the best split of each node."""
    column, low, high = (np.full(nodes, x, "int32") for x in (0, 1, 0))
    best, chances, start = np.zeros(nodes), np.zeros((nodes, 2)), 0
    for j, (size, (asking, allowed)) in enumerate(zip(bins.sizes, asked)):
        found = counts[start:start + len(asking) * size * 2].reshape(len(asking), size, 2)
        start += found.size
        total = found.sum(axis=1, keepdims=True)
        numeric = j < len(bins.edges)
        right = total - found.cumsum(axis=1)[:, :-1] if numeric else found[:, 1:]
        possible = allowed & right.any(axis=-1) & (total - right).any(axis=-1)
        left, right, total = ((total - right) * weights, right * weights, total * weights)
        gain = np.where(possible, sum(x[..., 1] * _share(x) for x in (left, right)) - total[..., 1] * _share(total), 0)
        unsplit = best[asking] == 0
        chances[asking[unsplit], 0] = _share(total)[unsplit, 0]
        if not gain.size:
            continue
        cut = gain.argmax(axis=1)
        rows = np.flatnonzero(gain[np.arange(len(asking)), cut] > best[asking] + 1e-9)
        at, cut = asking[rows], cut[rows]
        best[at], column[at], low[at], high[at] = gain[rows, cut], j, cut + 1, size - 1 if numeric else cut + 1
        chances[at] = np.stack([_share(left[rows, cut]), _share(right[rows, cut])], axis=1)
    return column, low, high, best, chances


def fit(rows: DataFrame, mark: str, bins: Bins, draw: Draw, trees: int, depth: int, weights: tuple[float, float] = (1.0, 1.0),
        seed: int = 42) -> Forest:
    """A forest learned from ``features`` of ``rows``, which should be stored.  Column ``mark``
    is below 0 for label 1, and else any number that ``draw`` can use; ``weights`` are those
    of label 0 and 1."""
    base = _blocks(rows, mark, bins, "int64").persist(StorageLevel.MEMORY_AND_DISK)
    tasks = min(trees, 2 * base.context.defaultParallelism)
    forest = Forest.unsplit(bins, trees, depth)
    for level in range(depth):
        nodes = 2 ** level

        def counted(block, level=level, nodes=nodes) -> Iterator[tuple[int, np.ndarray]]:
            part, codes, marks = block
            ones = (marks < 0).astype("int64")
            for tree in range(trees):
                seen, times = draw(part, marks, tree)
                if len(seen):
                    node = forest.place(tree, codes, seen, level)
                    yield tree, _counts(codes, ones, seen, times, node, _asked(bins, seed, tree, level), bins, nodes)

        def split(found, level=level, nodes=nodes) -> Iterator[tuple]:
            sums = {}
            for tree, counts in found:
                sums[tree] = sums[tree] + counts if tree in sums else counts.astype("int64")
            for tree, counts in sums.items():
                yield tree, _split(counts, _asked(bins, seed, tree, level), bins, nodes, weights)

        level_nodes = slice(nodes - 1, 2 * nodes - 1)
        for tree, (column, low, high, gains, chances) in base.flatMap(counted).partitionBy(tasks, int).mapPartitions(split).collect():
            for kept, new in zip((forest.column, forest.low, forest.high, forest.gains), (column, low, high, gains)):
                kept[tree, level_nodes] = new
            if level == depth - 1:
                forest.chances[tree] = chances.reshape(-1)
    base.unpersist()
    return forest
