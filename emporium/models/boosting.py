"""Gradient-boosted trees for a yes/no label, several configurations at once.

Numeric columns are cut into bins of about equal frequency, and each one-hot block is one
column of codes.  A tree grows level by level: every partition sums the gradients of its
rows per node and bin, and the splits follow from the sums of all partitions.  All
configurations grow their next trees in the same passes over the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 32
# Penalty on the size of leaf values, and the least curvature on each side of a split.
PENALTY = 1.0
LEAST_SIDE = 1.0
# Scores are worked out anew from all trees after so many rounds, which keeps lineages short.
FRESH_SCORES = 25


@dataclass(frozen=True)
class Boosting:
    """``rounds`` trees, each adding ``step`` times its values, on random shares of the rows
    and columns; ``weights`` of label 0 and 1."""
    rounds: int
    step: float
    rows: float
    columns: float
    weights: tuple[float, float]


@dataclass
class Bins:
    """``edges`` of each numeric column, which come first, and the ``blocks`` of one-hot
    columns after them, by their number of columns."""
    edges: list[np.ndarray]
    blocks: list[int]

    @classmethod
    def fit(cls, rows: DataFrame, numeric: int, blocks: list[int]) -> "Bins":
        values = rows.select(vector_to_array("features").alias("v"))
        shares = [i / BINS for i in range(BINS)]
        found = values.agg(*[F.percentile_approx(F.get("v", F.lit(j)), shares, 10_000) for j in range(numeric)]).first()
        return cls([np.unique(np.array(x or [0.0])) for x in found], blocks)

    @property
    def sizes(self) -> list[int]:
        return [len(e) + 1 for e in self.edges] + [n + 1 for n in self.blocks]

    @property
    def dtype(self) -> str:
        return "uint8" if max(self.sizes) <= 256 else "uint32"

    def codes(self, features: np.ndarray) -> np.ndarray:
        """For each binned column the rows' codes; in a one-hot block, 0 if no column is set."""
        codes = [np.searchsorted(e, features[:, j]) for j, e in enumerate(self.edges)]
        start = len(self.edges)
        for n in self.blocks:
            block = features[:, start:start + n] > 0
            codes.append(block.argmax(axis=1) + 1 if n else np.zeros(len(features)))
            codes[-1] = np.where(block.any(axis=1), codes[-1], 0)
            start += n
        return np.array(codes, self.dtype)


class Tree:
    """A full binary tree: per node the column asked and the codes that go right."""

    def __init__(self, depth: int, width: int):
        self.depth = depth
        self.column = np.zeros(2 ** depth - 1, "int64")
        self.right = np.zeros((2 ** depth - 1, width), "uint8")
        self.values = np.zeros(2 ** depth)
        # Per node of the last level split, whether its right side is the smaller one.
        self.lesser = np.zeros(1, "int64")

    def place(self, codes: np.ndarray, levels: int) -> np.ndarray:
        """Each row's node within a level, from the left."""
        n, width = codes.shape[1], self.right.shape[1]
        node, rows = np.zeros(n, "int64"), np.arange(n)
        for level in range(levels):
            at = node + (2 ** level - 1)
            node = 2 * node + self.right.take(at * width + codes.take(self.column.take(at) * n + rows))
        return node

    def scores(self, codes: np.ndarray) -> np.ndarray:
        return self.values[self.place(codes, self.depth)]

    def split(self, level: int, sums: dict[int, np.ndarray], bins: Bins, allowed: list[np.ndarray], step: float) -> None:
        """Split the nodes of ``level`` where that helps most, given per binned column the sums
        of gradient and curvature per node and code."""
        total = next(iter(sums.values())).sum(axis=1)
        nodes = np.arange(2 ** level)
        best, right_sums = np.zeros(len(nodes)), np.zeros_like(total)
        for j, found in sums.items():
            numeric = j < len(bins.edges)
            right = total[:, None] - found.cumsum(axis=1)[:, :-1] if numeric else found[:, 1:]
            left = total[:, None] - right
            gain = _worth(left) + _worth(right) - _worth(total)[:, None]
            gain[(left[..., 1] < LEAST_SIDE) | (right[..., 1] < LEAST_SIDE) | ~allowed[j]] = 0
            cut = gain.argmax(axis=1)
            for i in np.flatnonzero(gain[nodes, cut] > best + 1e-9):
                at, best[i], right_sums[i] = i + 2 ** level - 1, gain[i, cut[i]], right[i, cut[i]]
                codes = np.arange(self.right.shape[1])
                self.column[at], self.right[at] = j, codes > cut[i] if numeric else codes == cut[i] + 1
        self.lesser = (2 * right_sums[:, 1] <= total[:, 1]).astype("int64")
        if level == self.depth - 1:
            sides = np.stack([total - right_sums, right_sums], axis=1).reshape(-1, 2)
            self.values = -step * sides[:, 0] / (sides[:, 1] + PENALTY)


def _worth(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + PENALTY)


def _gradients(part: int, labels: np.ndarray, scores: np.ndarray, configs: list[Boosting], turn: int, seed: int) -> np.ndarray:
    """Gradient and curvature of the logistic loss per configuration and row; 0 for rows
    that the configuration's next tree does not see."""
    chance = 1 / (1 + np.exp(-scores))
    out = np.stack([chance - labels, chance * (1 - chance)], axis=1)
    for c, config in enumerate(configs):
        weight = np.where(labels == 1, config.weights[1], config.weights[0])
        if config.rows < 1:
            weight = weight * (np.random.default_rng([seed, turn, c, part]).random(len(labels)) < config.rows)
        out[c] *= weight
    return out.astype("float32")


def _sums(codes: np.ndarray, gradients: np.ndarray, tree: Tree, level: int, sizes: list[int], used: list[int]) -> dict[int, np.ndarray]:
    """Sums of gradient and curvature per node and code; below the root, only of the smaller
    child of each node above."""
    slope, curve = gradients.astype("float64")
    node, seen = tree.place(codes, level), curve > 0
    if level:
        seen &= (node & 1) == tree.lesser.take(node >> 1)
        node >>= 1
    rows = np.flatnonzero(seen)
    node, slope, curve = node[rows], slope[rows], curve[rows]
    nodes, out = 1 << max(level - 1, 0), {}
    for j in used:
        at = node * sizes[j] + codes[j].take(rows)
        out[j] = np.stack([np.bincount(at, w, nodes * sizes[j]) for w in (slope, curve)], axis=1).reshape(nodes, sizes[j], 2)
    return out


def _with_siblings(found: np.ndarray, above: np.ndarray, lesser: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level, from those of the smaller children and the level above."""
    other, right = above - found, lesser[:, None, None] == 1
    return np.stack([np.where(right, other, found), np.where(right, found, other)], axis=1).reshape(-1, *found.shape[1:])


def _added(a: list[dict], b: list[dict]) -> list[dict]:
    return [{j: x[j] + y[j] for j in x} for x, y in zip(a, b)]


def _blocks(rows: DataFrame, label: str, bins: Bins, dtype: str = "uint8"):
    """An RDD with one (partition number, codes, labels) per partition that has rows."""
    def coded(frames):
        for df in frames:
            if len(df):
                yield pd.DataFrame({"codes": [bins.codes(np.stack(df["v"])).tobytes()], "labels": [df["y"].to_numpy(dtype).tobytes()]})

    def joined(part, found):
        found = [(np.frombuffer(r["codes"], bins.dtype).reshape(len(bins.sizes), -1), np.frombuffer(r["labels"], dtype)) for r in found]
        if found:
            yield part, np.concatenate([c for c, _ in found], axis=1), np.concatenate([y for _, y in found])

    return (rows.select(vector_to_array("features").alias("v"), F.col(label).alias("y"))
            .mapInPandas(coded, "codes binary, labels binary").rdd.mapPartitionsWithIndex(joined))


def fit(rows: DataFrame, label: str, bins: Bins, configs: list[Boosting], depth: int = 5, seed: int = 42) -> list[list[Tree]]:
    """The trees of each configuration, learned from ``features`` and ``label`` of ``rows``,
    which should be stored."""
    sizes = bins.sizes
    base = _blocks(rows, label, bins).persist(StorageLevel.MEMORY_AND_DISK)
    forests, rng = [[] for _ in configs], np.random.default_rng(seed)
    hops = 1 if base.getNumPartitions() <= 64 else 2
    state, old = None, []
    for turn in range(max(c.rounds for c in configs)):
        if turn % FRESH_SCORES == 0:
            def scored(block, turn=turn, forests=[list(f) for f in forests]):
                part, codes, labels = block
                scores = np.array([sum((t.scores(codes) for t in f), np.zeros(len(labels))) for f in forests], "float32")
                return part, codes, labels, scores, _gradients(part, labels, scores, configs, turn, seed)
            following = base.map(scored)
        else:
            def moved(block, turn=turn, last=[f[-1] if c.rounds >= turn else None for c, f in zip(configs, forests)]):
                part, codes, labels, scores, _ = block
                scores = np.array([s + t.scores(codes) if t else s for s, t in zip(scores, last)], "float32")
                return part, codes, labels, scores, _gradients(part, labels, scores, configs, turn, seed)
            following = state.map(moved)
        old, state = [state] if state else [], following.persist(StorageLevel.MEMORY_AND_DISK)

        growing = [c for c, config in enumerate(configs) if turn < config.rounds]
        trees = {c: Tree(depth, max(sizes)) for c in growing}
        allowed = {c: _drawn_columns(bins, configs[c].columns, rng) for c in growing}
        used = {c: [j for j, columns in enumerate(allowed[c]) if columns.any()] for c in growing}
        above = {}
        for level in range(depth):
            def summed(block, level=level, trees=trees, used=used):
                return [_sums(block[1], block[4][c], tree, level, sizes, used[c]) for c, tree in trees.items()]
            for c, found in zip(growing, state.map(summed).treeReduce(_added, hops)):
                above[c] = {j: _with_siblings(x, above[c][j], trees[c].lesser) if level else x for j, x in found.items()}
                trees[c].split(level, above[c], bins, allowed[c], configs[c].step)
            while old:
                old.pop().unpersist()
        for c in growing:
            forests[c].append(trees[c])
    state.unpersist()
    base.unpersist()
    return forests


def _drawn_columns(bins: Bins, share: float, rng: np.random.Generator) -> list[np.ndarray]:
    """Which encoded columns a tree may ask for, per binned column."""
    n = len(bins.edges) + sum(bins.blocks)
    drawn = np.zeros(n, bool)
    drawn[rng.permutation(n)[:max(1, round(share * n))]] = True
    return np.split(drawn, np.cumsum([1] * len(bins.edges) + bins.blocks)[:-1])


def probabilities(forests: list[list[Tree]], bins: Bins) -> Column:
    """Probability of label 1 by each forest, as an array."""
    @F.pandas_udf("array<double>")
    def chances(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        codes = bins.codes(np.stack(features))
        scores = np.array([sum((t.scores(codes) for t in f), np.zeros(len(features))) for f in forests])
        return pd.Series(list((1 / (1 + np.exp(-scores))).T))

    return chances(vector_to_array("features"))
