"""k-nearest-neighbour imputation of the numeric features.

Numerics are standardised with the train mean and deviation.  A missing value
of feature j in a row becomes the distance-weighted mean of feature j over the
3 nearest train rows that have it; distance is Euclidean over the features
both rows have, scaled up by (features / shared features), and a donor at
distance 0 takes all the weight.  Ties in distance go to the smaller donor id.
An indicator column marks each feature that was missing.

The search is exact and runs as Spark joins, without comparing every row with
every train row.  A few well-filled, many-valued and weakly correlated
features are cut into equal-frequency bins (edges from one quantile pass over
the donors), so every donor falls in a grid cell; a donor missing a blocking
feature sits in that feature's "any" bin.  A feature the query lacks bounds
nothing, so cells are keyed per pattern of present blocking features: in the
cells of a pattern, the features it lacks do not split the donors, and a query
never fans out over their bins.  Donors are placed once per pattern that occurs
among the queries (at most 2^BLOCK_FEATURES).  The distance over the blocking
features alone, from a query to the nearest point of a cell, never exceeds the
query's distance to a donor of that cell (the full distance sums more squared
terms and scales them up), so it bounds what the cell can offer.

The search runs in rounds.  Each query keeps a searched radius s (all cells
with bound <= s are done) and its best 3 donors per missing feature so far.
Its need R is the largest 3rd-best distance over its missing features
(infinite while a feature has fewer than 3).  Once R <= s no unsearched donor
can enter a top 3, and the query is final; otherwise the next round searches
the cells with s < bound <= R (or a growing radius while R is infinite).  The
first round searches the cells holding the query's own point.

Within a round, (query, cell) pairs meet the cell's donors through a cogroup
keyed by (cell, donor slice, query slice): a crowded cell is cut into slices
of at most DONOR_SLICE donors and QUERY_SLICE queries by a hash of the id, so
no task holds a whole hot cell, and each task emits only its 3 best donors
per (query, feature), never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.models.dataset import CATEGORICAL, LABEL, NUMERIC
from emporium.session import ensure_checkpoint_dir

NEIGHBOURS = 3
# Grid shape: blocking features, and donors aimed at per cell.  The number of cells
# grows with the donors.
BLOCK_FEATURES = 3
CELL_TARGET = 1000
# Slice bounds of one cogroup task, and queries scored per numpy block.
DONOR_SLICE = 4096
QUERY_SLICE = 1024
QUERY_BLOCK = 64
# Relative slack on radii so float rounding never skips a cell.
SLACK = 1e-9

_BEST_SCHEMA = "order_id string, j int, dist double, donor string, value double"


def _slack(r):
    return r * (1 + SLACK) + SLACK


class _Grid:
    """Blocking features with their bin edges and donor value ranges."""

    def __init__(self, dims, edges, lows, highs):
        self.dims, self.edges, self.lows, self.highs = dims, edges, lows, highs

    @classmethod
    def fit(cls, donors: DataFrame, width: int) -> "_Grid":
        """Two aggregate passes over the donors: per feature its count, distinct values
        and range, with pairwise correlations, and then the quantiles of the chosen ones."""
        val = [F.when(~F.isnan(F.col("v")[j]), F.col("v")[j]) for j in range(width)]
        aggs = [F.count(F.lit(1)).alias("n")]
        for j in range(width):
            aggs += [F.count(val[j]).alias(f"c{j}"),
                     F.approx_count_distinct(val[j]).alias(f"d{j}"),
                     F.min(val[j]).alias(f"lo{j}"), F.max(val[j]).alias(f"hi{j}")]
        for a in range(width):
            for b in range(a + 1, width):
                aggs.append(F.corr(val[a], val[b]).alias(f"r{a}_{b}"))
        st = donors.agg(*aggs).first()
        n = st["n"]
        best_count = max([st[f"c{j}"] for j in range(width)] + [0])
        eligible = [j for j in range(width)
                    if st[f"d{j}"] >= 8 and st[f"c{j}"] > 0 and st[f"c{j}"] >= best_count / 2]

        def corr(a, b):
            a, b = min(a, b), max(a, b)
            r = st[f"r{a}_{b}"]
            return 1.0 if r is None or math.isnan(r) else abs(r)

        dims = []
        # Greedy: the best-filled, most varied feature first, then each time
        # the one least correlated with those already taken.
        while eligible and len(dims) < BLOCK_FEATURES:
            pick = min(eligible, key=lambda j: (
                max((corr(j, d) for d in dims), default=0.0), -st[f"c{j}"], -st[f"d{j}"], j))
            dims.append(pick)
            eligible.remove(pick)
        if not dims:
            return cls([], [], [], [])
        bins = max(2, round((n / CELL_TARGET) ** (1 / len(dims))))
        quantiles = donors.agg(*[F.percentile_approx(val[j], [i / bins for i in range(1, bins)], max(10_000, 20 * bins)) for j in dims]).first()
        edges, lows, highs = [], [], []
        for j, found in zip(dims, quantiles):
            edges.append(sorted(set(map(float, found))))
            lows.append(float(st[f"lo{j}"]))
            highs.append(float(st[f"hi{j}"]))
        return cls(dims, edges, lows, highs)

    @property
    def span(self) -> float:
        """Diameter of the donors' box over the blocking features."""
        return math.sqrt(sum((h - l) ** 2 for l, h in zip(self.lows, self.highs)))

    @property
    def step(self) -> float:
        """Mean bin width: the first radius tried for a query still short of donors."""
        widths = [(h - l) / (len(e) + 1) for e, l, h in zip(self.edges, self.lows, self.highs)]
        return max(sum(widths) / len(widths), 1e-6) if widths else 1.0

    def bin_of(self, k: int):
        x = F.col("v")[self.dims[k]]
        passed = F.filter(F.array(*map(F.lit, self.edges[k])), lambda e: e <= x)
        return F.when(F.isnan(x), F.lit(-1)).otherwise(F.size(passed))

    def pattern(self):
        """Bit k set where the row has blocking feature k."""
        bits = F.lit(0)
        for k, j in enumerate(self.dims):
            bits = bits + F.when(~F.isnan(F.col("v")[j]), F.lit(1 << k)).otherwise(F.lit(0))
        return bits

    def cell_key(self, bins, pattern):
        """Cell id from the query pattern and one bin per blocking feature
        (-1: the donor lacks it; -2: the pattern lacks it)."""
        key = pattern.cast("long")
        for b in bins:
            key = key * F.lit(max(map(len, self.edges)) + 3).cast("long") + (b + 2).cast("long")
        return key

    def intervals(self, k: int):
        e, lo, hi = self.edges[k], self.lows[k], self.highs[k]
        bounds = [lo] + e + [hi]
        return [(i, bounds[i], bounds[i + 1]) for i in range(len(e) + 1)]


def _empty() -> pd.DataFrame:
    # Typed columns: Arrow cannot convert untyped empty columns to the schema.
    return pd.DataFrame({"order_id": np.array([], object), "j": np.array([], "int32"),
                         "dist": np.array([], "float64"), "donor": np.array([], object),
                         "value": np.array([], "float64")})


def _nearest(qdf: pd.DataFrame, ddf: pd.DataFrame) -> pd.DataFrame:
    """Best NEIGHBOURS donors of ``ddf`` per (query, missing feature) of ``qdf``."""
    if qdf.empty or ddf.empty:
        return _empty()
    ddf = ddf.sort_values("order_id", kind="stable")
    d_ids = ddf["order_id"].to_numpy()
    dm = np.vstack(ddf["v"].to_numpy()).astype("float64")
    d_present = ~np.isnan(dm)
    dz = np.nan_to_num(dm)
    width = dm.shape[1]
    q_ids_all = qdf["order_id"].to_numpy()
    qm_all = np.vstack(qdf["v"].to_numpy()).astype("float64")
    out = []
    for start in range(0, len(qdf), QUERY_BLOCK):
        q_ids = q_ids_all[start:start + QUERY_BLOCK]
        qm = qm_all[start:start + QUERY_BLOCK]
        q_present = ~np.isnan(qm)
        both = q_present[:, None, :] & d_present[None, :, :]
        diff = np.where(both, dz[None, :, :] - np.nan_to_num(qm)[:, None, :], 0.0)
        shared = both.sum(2)
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(width / shared * (diff ** 2).sum(2))
        dist[shared == 0] = np.inf
        for j in range(width):
            q_sel = np.flatnonzero(~q_present[:, j])
            d_sel = np.flatnonzero(d_present[:, j])
            if q_sel.size == 0 or d_sel.size == 0:
                continue
            sub = dist[np.ix_(q_sel, d_sel)]
            # Donors are in id order, so a stable sort breaks distance ties by id.
            order = np.argsort(sub, axis=1, kind="stable")[:, :NEIGHBOURS]
            rows = np.repeat(np.arange(q_sel.size), order.shape[1])
            picked = d_sel[order.ravel()]
            dd = sub[rows, order.ravel()]
            keep = np.isfinite(dd)
            out.append(pd.DataFrame({
                "order_id": q_ids[q_sel[rows[keep]]], "j": np.full(keep.sum(), j, "int32"),
                "dist": dd[keep], "donor": d_ids[picked[keep]], "value": dm[picked[keep], j]}))
    if not out:
        return _empty()
    return pd.concat(out, ignore_index=True)


def _cells_within(grid: _Grid, queries: DataFrame) -> DataFrame:
    """(order_id, v, cell) for every cell whose bound lies in (s_from, s_to]
    of the query's row; queries carry columns s_from and s_to."""
    rows = queries
    gaps = []
    for k in range(len(grid.dims)):
        x = F.col("v")[grid.dims[k]]
        table = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit(lo).alias("lo"),
                                   F.lit(hi).alias("hi"))
                          for i, lo, hi in grid.intervals(k)])
        with_gap = F.transform(table, lambda s: F.struct(
            s["bin"].alias("bin"),
            F.greatest(s["lo"] - x, F.lit(0.0), x - s["hi"]).alias("gap")))
        any_bin = F.array(F.struct(F.lit(-1).alias("bin"), F.lit(0.0).alias("gap")))
        unsplit = F.array(F.struct(F.lit(-2).alias("bin"), F.lit(0.0).alias("gap")))
        near = F.filter(with_gap, lambda s: s["gap"] <= F.col("s_to"))
        choice = F.when(F.isnan(x), unsplit).otherwise(F.concat(any_bin, near))
        rows = rows.withColumn(f"_b{k}", F.explode(choice))
        gaps.append(F.col(f"_b{k}.gap"))
    bound = F.sqrt(sum((g * g for g in gaps), F.lit(0.0)))
    cell = grid.cell_key([F.col(f"_b{k}.bin") for k in range(len(grid.dims))], grid.pattern())
    return (rows.filter((bound > F.col("s_from")) & (bound <= F.col("s_to")))
            .select("order_id", "v", cell.alias("cell")))


def _round(grid: _Grid, donors: DataFrame, cells: DataFrame, active: DataFrame) -> DataFrame:
    """Best donors per (query, feature) among the cells this round reaches."""
    # Cells are few, about one per CELL_TARGET donors, so their sizes are sent to the rows:
    # donors move once a round, and only those of cells that a query reaches.
    reach = _cells_within(grid, active).join(F.broadcast(cells), "cell")
    per_cell = reach.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(QUERY_SLICE)).cast("int").alias("n_q"))
    q_side = (reach.join(F.broadcast(per_cell), "cell")
              .withColumn("qslice", F.pmod(F.xxhash64("order_id", F.lit(1)), F.col("n_q")))
              .withColumn("dslice", F.explode(F.sequence(F.lit(0), F.col("n_d") - 1)))
              .select("cell", "dslice", "qslice", "order_id", "v"))
    d_side = (donors.join(F.broadcast(per_cell), "cell")
              .withColumn("qslice", F.explode(F.sequence(F.lit(0), F.col("n_q") - 1)))
              .select("cell", "dslice", "qslice", "order_id", "v"))
    keys = ["cell", "dslice", "qslice"]
    # Fresh column ids on one side: both sides may stem from the same table,
    # which a cogroup (unlike a join) does not tell apart by itself.
    d_side = d_side.select(*[F.col(c).alias(c) for c in d_side.columns])
    return (q_side.groupBy(*keys).cogroup(d_side.groupBy(*keys))
            .applyInPandas(lambda q, d: _nearest(q, d), _BEST_SCHEMA))


def _top(candidates: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("order_id", "j").orderBy("dist", "donor"))
    return candidates.withColumn("_rk", rank).filter(F.col("_rk") <= NEIGHBOURS).drop("_rk")


def _need(queries: DataFrame, best: DataFrame, width: int) -> DataFrame:
    """(order_id, need): the largest NEIGHBOURS-th best distance over the
    query's missing features, infinite while one has fewer donors."""
    missing = queries.select("order_id", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.isnan(F.col("v")[j]))).alias("j"))
    stats = best.groupBy("order_id", "j").agg(F.count(F.lit(1)).alias("n"),
                                              F.max("dist").alias("far"))
    joined = missing.join(stats, ["order_id", "j"], "left")
    short = F.coalesce(F.col("n"), F.lit(0)) < NEIGHBOURS
    return joined.groupBy("order_id").agg(F.max(
        F.when(short, F.lit(float("inf"))).otherwise(F.col("far"))).alias("need"))


def neighbour_values(donors: DataFrame, queries: DataFrame) -> DataFrame:
    """(order_id, j, imputed) for each missing cell of ``queries``.

    Both inputs hold (order_id string, v array<double>) with NaN for a missing
    value; every query row should miss at least one value.  Each round reads the
    donors again: pass stored ones."""
    ensure_checkpoint_dir(donors.sparkSession)
    first = queries.take(1)
    width = len(first[0]["v"]) if first else len(NUMERIC)
    grid = _Grid.fit(donors, width)
    # At most 2^BLOCK_FEATURES distinct values: a bounded collect.
    patterns = [r[0] for r in queries.select(grid.pattern().alias("p")).distinct().collect()]
    per_pattern = donors.withColumn("_p", F.explode(F.array(*[F.lit(p) for p in patterns or [0]])))
    placed = per_pattern.withColumn("cell", grid.cell_key(
        [F.when(F.shiftright(F.col("_p"), k) % 2 == 1, grid.bin_of(k)).otherwise(F.lit(-2))
         for k in range(len(grid.dims))], F.col("_p")))
    cells = placed.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(DONOR_SLICE)).cast("int").alias("n_d")).checkpoint(eager=True)
    # Placing a donor costs less than storing it once per pattern, so each round does it anew.
    placed = (placed.join(F.broadcast(cells), "cell")
              .withColumn("dslice", F.pmod(F.xxhash64("order_id", F.lit(2)), F.col("n_d")))
              .select("cell", "dslice", "order_id", "v"))
    span, step = grid.span, grid.step

    best = None
    active = queries.select("order_id", "v", F.lit(-1.0).alias("s_from"),
                            F.lit(0.0).alias("s_to"))
    while True:
        bounds = active.select("order_id", "v", _slack(F.col("s_from")).alias("s_from"),
                               _slack(F.col("s_to")).alias("s_to"))
        found = _round(grid, placed, cells, bounds)
        best = _top(found if best is None else best.unionByName(found)).checkpoint(eager=True)
        searched = active.select("order_id", "v", F.col("s_to").alias("s"))
        need = _need(searched, best, width)
        state = searched.join(need, "order_id", "left").withColumn(
            "need", F.coalesce(F.col("need"), F.lit(float("inf"))))
        s, r = F.col("s"), F.col("need")
        grow = F.when(F.lit(4.0) * s >= F.lit(span), F.lit(float("inf"))).otherwise(
            F.greatest(F.lit(4.0) * s, F.lit(step)))
        active = (state.filter(r > s)
                  .select("order_id", "v", s.alias("s_from"),
                          F.when(r == F.lit(float("inf")), grow).otherwise(r).alias("s_to"))
                  .checkpoint(eager=True))
        if active.isEmpty():
            break

    zero = F.max((F.col("dist") == 0).cast("int")).over(Window.partitionBy("order_id", "j"))
    weighted = best.withColumn("_zero", zero).withColumn(
        "wt", F.when(F.col("_zero") == 1, (F.col("dist") == 0).cast("double"))
        .otherwise(1.0 / F.col("dist")))
    return weighted.groupBy("order_id", "j").agg(
        (F.sum(F.col("wt") * F.col("value")) / F.sum("wt")).alias("imputed"))


def _standardised(study) -> tuple[DataFrame, list[str]]:
    train = study.train
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                      *[F.stddev_samp(c).alias(f"s_{c}") for c in NUMERIC]).first()
    cols = []
    for c in NUMERIC:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            cols.append(F.lit(None).cast("double").alias(c))
        else:
            scale = s if s else 1.0
            cols.append(((F.col(c) - F.lit(m)) / F.lit(scale)).alias(c))
    base = study.split_set.select("order_id", LABEL, "split", *CATEGORICAL, *cols)
    return base, NUMERIC


def knn_impute_features(study) -> DataFrame:
    """Encoded rows (order_id, label, split, features) with KNN-imputed numerics,
    missing indicators and the one-hot categorical blocks of the study's encoder."""
    base, numeric = _standardised(study)
    as_array = F.array(*[F.coalesce(F.col(c), F.lit(float("nan"))) for c in numeric])
    missing_any = F.lit(False)
    for c in numeric:
        missing_any = missing_any | F.col(c).isNull()
    donors = base.filter(F.col("split") == "train").select("order_id", as_array.alias("v"))
    queries = base.filter(missing_any).select("order_id", as_array.alias("v"))
    filled = neighbour_values(donors, queries)
    cols = ["order_id", LABEL, "split", *CATEGORICAL]
    wide = filled.groupBy("order_id").pivot("j", list(range(len(numeric)))).agg(
        F.first("imputed"))
    wide = wide.select("order_id", *[F.col(str(j)).alias(f"_imp{j}")
                                     for j in range(len(numeric))])
    base = base.join(wide, "order_id", "left")
    train_missing = study.train.agg(*[(F.count(F.lit(1)) - F.count(c)).alias(c)
                                      for c in numeric]).first()
    flagged = [c for c in numeric if train_missing[c] > 0]
    out = base.select(
        *cols,
        *[F.coalesce(F.col(c), F.col(f"_imp{j}"), F.lit(0.0)).alias(f"{c}__knn")
          for j, c in enumerate(numeric)],
        *[F.col(c).isNull().cast("double").alias(f"{c}__missing") for c in flagged])
    encoded = study.encoder.transform(
        out.fillna("Missing", subset=CATEGORICAL).select(
            *out.columns, *[F.lit(0.0).alias(c) for c in NUMERIC if c not in out.columns]))
    assembler = VectorAssembler(
        inputCols=[f"{c}__knn" for c in numeric] + [f"{c}__missing" for c in flagged]
        + [f"{c}__ohe" for c in CATEGORICAL], outputCol="knn_features")
    return (assembler.transform(encoded)
            .select("order_id", LABEL, "split", F.col("knn_features").alias("features"))
            .checkpoint(eager=True))
