"""Nearest neighbours by inner product, found through low-dimensional stable projections.

Vectors are first lengthened so that the largest inner product becomes the
smallest distance. Gaussian projections to a few dimensions keep distances in
distribution: the squared projected distance over the squared true one follows a
chi-squared law. A kd-tree over the projected points deals all rows into cells.

A query starts in its own cell. From then on its neighbours are taken in order
of projected distance, each verified on the original vectors, until a nearer
neighbour than the k-th found would have shown up by now with the probability
asked for. The search runs in two steps, each one join of queries with cells:
the home cell gives the first k-th distance, and with it the radius beyond which
no cell is opened and no row verified.

Equal vectors are searched for and found once; up to k + 1 of their ids, the
smallest, are all that an answer can hold. Vectors that are null, empty, zero or
hold null or non-finite components take no part. Shorter vectors count as ending
in zeros. Ties go to the smaller id; a repeated id stands for its smallest copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.sources.tables import staged

DIMENSIONS = 12
SAMPLE_ROWS = 20_000
CELL_ROWS = 4096
MAX_CELLS = 4096


def chi_square_quantile(p: float, k: int) -> float:
    """The value below which a chi-squared variable with an even number ``k`` of degrees falls with probability ``p``."""
    def below(x: float) -> float:
        term = total = math.exp(-x / 2)
        for i in range(1, k // 2):
            term *= x / 2 / i
            total += term
        return 1 - total

    low, high = 0.0, 20.0 * k + 100
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of doubles, short rows filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(float)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


class ProjectedTree:
    """Projection, and the cells of a kd-tree fitted to a sample of projected points."""

    def __init__(self, sample: np.ndarray, longest: float, cells: int, seed: int = 11):
        self.longest = longest
        self.width = sample.shape[1]
        self.axes = np.random.default_rng(seed).standard_normal((self.width + 1, DIMENSIONS))
        points = self.project(sample)
        self.low = np.full((1, DIMENSIONS), -np.inf)
        self.high = np.full((1, DIMENSIONS), np.inf)
        parts = [points]
        self.levels = []
        while len(parts) < cells:
            level, halves, low, high = [], [], [], []
            for k, part in enumerate(parts):
                axis = int(np.argmax(part.std(0))) if len(part) > 1 else 0
                cut = float(np.median(part[:, axis])) if len(part) else 0.0
                level.append((axis, cut))
                left, right = self.high[k].copy(), self.low[k].copy()
                left[axis], right[axis] = min(left[axis], cut), max(right[axis], cut)
                halves += [part[part[:, axis] < cut], part[part[:, axis] >= cut]]
                low += [self.low[k], right]
                high += [left, self.high[k]]
            self.levels.append((np.array([a for a, _ in level]), np.array([c for _, c in level])))
            parts, self.low, self.high = halves, np.array(low), np.array(high)

    def project(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Projected points; rows get a last component that makes all of them equally long, queries a zero."""
        last = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))
        return np.column_stack([x, last]) @ self.axes

    def cell(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        for axes, cuts in self.levels:
            at = 2 * at + (points[np.arange(len(points)), axes[at]] >= cuts[at])
        return at

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each cell."""
        out = np.zeros((len(points), len(self.low)))
        for d in range(DIMENSIONS):
            x = points[:, d:d + 1]
            out += np.maximum(0, np.maximum(self.low[:, d] - x, x - self.high[:, d])) ** 2
        return out


def _search(tree: ProjectedTree, k: int):
    """Answers of one cell for its queries: verified rows within each query's radius, at most k."""
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        sets, ids, scores = [], [], []
        if rows.num_rows and queries.num_rows:
            x, set_ids = _matrix(rows["v"], tree.width), rows["set_id"].to_numpy()
            points = tree.project(x)
            square = (points * points).sum(1)
            asked, names = queries["radius"].to_numpy(), queries["query"].to_numpy()
            y = _matrix(queries["v"], tree.width)
            for low in range(0, len(y), 256):
                part = y[low:low + 256]
                at = tree.project(part, True)
                far = square + (at * at).sum(1)[:, None] - 2 * at @ points.T > asked[low:low + 256, None] + 1e-9
                exact = part @ x.T
                exact[far] = -np.inf
                kept = min(k, len(x))
                best = np.argpartition(-exact, kept - 1, axis=1)[:, :kept]
                edge = np.take_along_axis(exact, best, 1).min(1)
                q, r = np.nonzero((exact >= edge[:, None]) & (exact > -np.inf))
                sets.append(names[low + q])
                ids.append(set_ids[r])
                scores.append(exact[q, r])
        empty = [np.zeros(0, np.int64)]
        return pa.table({"query": np.concatenate(sets or empty), "set_id": np.concatenate(ids or empty),
                         "score": np.concatenate(scores or [np.zeros(0)])})
    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.95, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k rows of ``vectors`` with the largest inner products for each query.

    Both have ``vec_id`` and ``embedding``; a row with the query's own id is no
    answer. ``certainty`` is the probability with which the search may only stop
    once the k-th neighbour is found. The tree is fitted to ``sample_rows`` rows.
    """
    usable = F.expr("vec_id is not null and size(v) > 0 and exists(v, x -> x <> 0) "
                    "and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable)
    first = Window.partitionBy("v").orderBy("vec_id")
    # The few smallest ids of equal vectors are kept before rows move.
    few = (clean(vectors).distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
           .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    rows = staged(few.withColumn("set_id", F.element_at("ids", 1)))
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("v")), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)"))).first()
    if not n:
        return clean(queries).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    sample = rows.select("v").orderBy(F.xxhash64("v")).limit(sample_rows).toArrow()
    tree = ProjectedTree(_matrix(sample["v"], width), longest, min(MAX_CELLS, max(1, n // CELL_ROWS)))
    stop = chi_square_quantile(certainty, DIMENSIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            yield pa.RecordBatch.from_arrays([t.column("set_id"), t.column("v"), pa.array(tree.cell(tree.project(_matrix(t.column("v"), width))))],
                                             ["set_id", "v", "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in batches:
            points = tree.project(_matrix(t.column("v"), width), True)
            away, home = tree.distances(points), tree.cell(points)
            radius = t.column("radius").to_numpy(zero_copy_only=False).astype(float)
            first_round = np.isnan(radius)
            open_now = away <= np.where(first_round, -1.0, radius)[:, None]
            open_now[first_round, home[first_round]] = True
            q, cell = np.nonzero(open_now)
            taken = t.take(pa.array(q))
            yield pa.RecordBatch.from_arrays(
                [taken.column("query"), taken.column("v"), pa.array(np.where(first_round, np.inf, radius)[q]), pa.array(cell)],
                ["query", "v", "radius", "cell"])

    cells = staged(rows.select("set_id", "v").mapInArrow(place, "set_id long, v array<double>, cell long"))
    asked = staged(clean(queries).distinct().groupBy("v").agg(F.min("vec_id").alias("query")))
    search = _search(tree, k + 1)

    def answers(open_cells: DataFrame) -> DataFrame:
        opened = open_cells.mapInArrow(visit, "query long, v array<double>, radius double, cell long")
        return cells.groupBy("cell").cogroup(opened.groupBy("cell")).applyInArrow(search, "query long, set_id long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "set_id")
    home = staged(answers(asked.withColumn("radius", F.lit(None).cast("double"))))
    # Sets found so far hold k + 1 rows or more once their ids are counted; too few leave the radius open.
    reach = (home.join(rows.select("set_id", F.size("ids").alias("n")), "set_id")
             .withColumn("so_far", F.sum("n").over(best.rowsBetween(Window.unboundedPreceding, 0)))
             .where(F.col("so_far") >= k + 1).groupBy("query").agg(F.max("score").alias("edge")))
    square = F.expr("aggregate(v, 0D, (s, x) -> s + x * x)")
    radius = F.greatest(F.lit(longest) + square - 2 * F.col("edge"), F.lit(0.0)) * stop
    wide = asked.join(reach, "query", "left").select("query", "v", F.coalesce(radius, F.lit(float("inf"))).alias("radius"))
    home = home.unionByName(answers(wide)).groupBy("query", "set_id").agg(F.max("score").alias("score"))
    found = home.withColumn("n", F.row_number().over(best)).where(F.col("n") <= 2 * (k + 1)).drop("n")
    found = found.join(rows.select("set_id", "ids"), "set_id").select("query", "score", F.explode("ids").alias("vec_id"))
    top = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (found.withColumn("n", F.row_number().over(top)).where(F.col("n") <= k + 1)
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("found")))
    named = clean(queries).select(F.col("vec_id").alias("query_id"), "v").distinct().join(asked, "v").drop("v").join(found, "query")
    return (named.select("query_id", F.posexplode(F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, k)).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.minus")).alias("score")))
