"""Nearest neighbours by inner product, with a vantage-point tree in every shard.

A shard holds vectors of like length. One added coordinate gives them the same
length, and queries are scaled to it, so the largest inner product is the
smallest distance and the triangle inequality holds. A branch is skipped if its
smallest possible distance exceeds ``factor`` times the distance of the worst
neighbour held so far: factor 1 skips only what cannot matter and so is exact,
smaller factors skip more. How small it may be depends on the vectors, so it is
tuned in every shard on a few queries whose neighbours are known exactly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.session import stored

NEIGHBOURS = 20
#: Candidates in a tree and queries that search it together, about.
SHARD_ROWS = 20_000
BLOCK_QUERIES = 5_000
#: Vectors in a leaf, which is compared as a whole.
LEAF_ROWS = 256
#: Factors tried, the share of the true neighbours that the chosen one must find, and the queries it is tried on.
FACTORS = (0.1, 0.15, 0.2, 0.3, 0.5, 0.7, 0.85)
RECALL = 0.98
TRIAL_QUERIES = 48
#: Neighbours held beyond those asked for, as sums of products may differ in their last bits.
SPARE = 8


class Node(NamedTuple):
    """A vantage point with the distances that either side spans, or a leaf of rows."""

    rows: np.ndarray | None
    point: int = -1
    spans: tuple[tuple[float, float], ...] = ()
    sides: tuple["Node", ...] = ()


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, leaf_rows: int = LEAF_ROWS) -> Node:
    """Split the points again and again at the median distance from one of them."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) <= leaf_rows:
        return Node(rows)
    centre = points[rows].mean(axis=0)
    point = int(rows[np.argmax(((points[rows] - centre) ** 2).sum(axis=1))])  # far from the middle parts best
    distance = np.sqrt(((points[rows] - points[point]) ** 2).sum(axis=1))
    order = np.argsort(distance, kind="stable")
    halves = order[:len(rows) // 2], order[len(rows) // 2:]
    return Node(None, point, tuple((distance[h[0]], distance[h[-1]]) for h in halves),
                tuple(build_tree(points, rows[h], leaf_rows) for h in halves))


def tuned_factor(points: np.ndarray, tree: Node, queries: np.ndarray, keep: int, recall: float = RECALL) -> float:
    """The smallest factor that finds the wanted share of neighbours for some of the queries."""
    trial = queries[:: max(1, len(queries) // TRIAL_QUERIES)]

    def search(factor: float, node: Node) -> list[set[int]]:
        tried = Search(points, trial, keep, factor)
        tried.visit(node, np.arange(len(trial)))
        return [set(rows.tolist()) for rows in tried.rows()]

    exact = search(1.0, Node(np.arange(len(points))))
    wanted = recall * sum(map(len, exact))
    return next((f for f in FACTORS if sum(len(a & b) for a, b in zip(exact, search(f, tree))) >= wanted), 1.0)


class Search:
    """The best rows found so far for a block of queries.

    What is held is one number per row: the squared distance in small steps, then
    the row. So of equally near rows the first ones stay.
    """

    EMPTY = np.iinfo(np.int64).max

    def __init__(self, points: np.ndarray, queries: np.ndarray, keep: int, factor: float) -> None:
        self.points, self.queries, self.factor = points, queries, factor
        self.row_bits = len(points).bit_length()
        longest = [np.sqrt((x ** 2).sum(axis=1).max(initial=0)) for x in (points, queries)]
        self.step = max(sum(longest) ** 2, 1e-300) / 2 ** (61 - self.row_bits)
        self.best = np.full((len(queries), keep), self.EMPTY)

    def rows(self) -> list[np.ndarray]:
        """The rows held for every query."""
        return [held[held < self.EMPTY] & ((1 << self.row_bits) - 1) for held in self.best]

    def visit(self, node: Node, of: np.ndarray) -> None:
        """Search a node for the queries numbered ``of``, the nearer side first."""
        if not len(of):
            return
        if node.rows is not None:
            steps = (self._squares(of, node.rows) / self.step).astype(np.int64)
            both = np.hstack([self.best[of], steps << self.row_bits | node.rows])
            keep = self.best.shape[1]
            self.best[of] = np.partition(both, keep - 1, axis=1)[:, :keep]
            return
        away = np.sqrt(self._squares(of, np.array([node.point]))[:, 0])
        least = [np.maximum(np.maximum(low - away, away - high), 0) for low, high in node.spans]
        outside = away > node.spans[0][1]
        for first in (0, 1):
            chosen = outside == bool(first)
            for side in (first, 1 - first):
                worst = self.best[of].max(axis=1)
                reach = np.where(worst == self.EMPTY, np.inf, np.sqrt(((worst >> self.row_bits) + 1) * self.step))
                self.visit(node.sides[side], of[chosen & (least[side] <= self.factor * reach + 1e-9 * away)])

    def _squares(self, of: np.ndarray, rows: np.ndarray) -> np.ndarray:
        q, x = self.queries[of], self.points[rows]
        return np.maximum((q ** 2).sum(axis=1)[:, None] + (x ** 2).sum(axis=1)[None, :] - 2 * (q @ x.T), 0)


def _scaled(vectors: np.ndarray, length: float) -> np.ndarray:
    """Each vector times a power of two, which keeps its ties, so that it is about as long as wanted."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])  # squares stay in range
    return np.ldexp(vectors, np.rint(np.log2(length / np.sqrt((vectors ** 2).sum(axis=1)))).astype(int)[:, None])


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int = NEIGHBOURS, factor: float | None = None) -> list[tuple[int, int, float]]:
    """(query, id, inner product) of the ``k`` largest products of every query, itself left out.

    Equal vectors stand in the tree once, with the smallest ids that can be needed.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, member = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    by_id = np.argsort(first)  # the distinct vectors in the order of their smallest ids
    distinct, member = vectors[first[by_id]], np.argsort(by_id)[member.ravel()]
    by_vector = np.argsort(member, kind="stable")
    ends = np.cumsum(np.bincount(member))
    members = [ids[by_vector[a:min(b, a + k + 1)]] for a, b in zip([0, *ends[:-1]], ends)]

    # One power of two for all of them keeps their order.
    small = np.ldexp(distinct, -int(np.frexp(np.abs(distinct).max())[1]))
    squares = (small ** 2).sum(axis=1)
    points = np.column_stack([small, np.sqrt(np.maximum(squares.max() - squares, 0))])
    asked = np.column_stack([_scaled(queries, np.sqrt(squares.max())), np.zeros(len(queries))])
    tree, keep = build_tree(points), k + 1 + SPARE
    search = Search(points, asked, keep, tuned_factor(points, tree, asked, keep) if factor is None else factor)
    search.visit(tree, np.arange(len(asked)))
    found = []
    for query, vector, rows in zip(query_ids.tolist(), queries, search.rows()):
        # Summed row by row in one order, so equal vectors have equal products.
        products = (distinct[rows] * vector).sum(axis=1).tolist()
        ranked = sorted((-p, i) for p, r in zip(products, rows) for i in members[r].tolist() if i != query)
        found += [(query, i, -p) for p, i in ranked[:k]]
    return found


def search_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                      k: int = NEIGHBOURS, factor: float | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``vectors`` to each query.

    Null vectors, and those with only zeros or with null or non-finite
    components, take no part. Vectors meet only queries of their own length.
    Every block of queries searches every shard. ``factor`` is tuned if not given.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        return df.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(
            F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).withColumn("width", F.size("v"))

    # Vectors of one shard differ in length by a factor of two at most.
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + (x / F.col("largest")) * (x / F.col("largest")))
    length = F.round(F.log2("largest") + F.log2(squares) / 2).cast("int")
    candidates = stored(usable(vectors).withColumn("largest", largest).withColumn("length", length).drop("largest"), "vectors")
    asked = stored(usable(queries), "vector-queries")
    shards = candidates.groupBy("width", "length").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    blocks = math.ceil(max(asked.count(), 1) / BLOCK_QUERIES)
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = candidates.join(shards, ["width", "length"]).withColumn("shard", part(F.col("shards"))).withColumn("block", each(F.lit(blocks)))
    right = asked.withColumn("block", part(F.lit(blocks))).join(shards, "width").withColumn("shard", each(F.col("shards")))
    left, right = (df.select("width", "length", "shard", "block", "id", "v").toDF("width", "length", "shard", "block", "id", "v") for df in (left, right))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["id"].to_numpy(), flat.reshape(table.num_rows, -1)

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = nearest(*matrix(held), *matrix(wanted), k, factor) if held.num_rows and wanted.num_rows else []
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    keys = ("width", "length", "shard", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark, folder: str) -> DataFrame:
    """The nearest 20 vectors to every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
