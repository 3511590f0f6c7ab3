"""Exact top-k inner-product search with ball trees, shard by shard.

Candidates are dealt into shards and queries into blocks.  Each query first
searches its home shard; its k-th best score there is the bar that every other
shard has to beat.  Within a shard, balls are visited in order of the upper
bound of their inner products, and skipped below the bar.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from somnia.session import stored


SHARD_ROWS = 20_000
QUERY_BLOCK = 4_000
LEAF = 256
SCALE = 256


@dataclass
class Ball:
    """A ball around rows ``first:last`` of the tree's order, and the two balls inside it."""

    first: int
    last: int
    centre: np.ndarray
    radius: float
    inner: tuple[Ball, Ball] | None = None


class BallTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors = vectors
        self.root = self._build(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _build(self, first: int, last: int) -> Ball:
        rows = self.order[first:last]
        own = self.vectors[rows]
        centre = own.mean(0)
        distance = np.linalg.norm(own - centre, axis=1)
        ball = Ball(first, last, centre, float(distance.max()))
        if len(rows) > LEAF and ball.radius > 0:
            far = own[distance.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            half = len(rows) // 2
            self.order[first:last] = rows[np.argpartition(own @ (other - far), half)]
            ball.inner = (self._build(first, first + half), self._build(first + half, last))
        return ball


class TopK:
    """The best k candidates of each query of a block, found so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bars: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.linalg.norm(vectors, axis=1)
        self.bars = bars.copy()
        self.found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))

    def bound(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        bound = self.vectors[rows] @ ball.centre + self.norms[rows] * ball.radius
        return bound + 1e-9 * (np.abs(bound) + self.norms[rows] * ball.radius) + 1e-6

    def visit(self, tree: BallTree, ball: Ball, rows: np.ndarray) -> None:
        rows = rows[self.bound(ball, rows) >= self.bars[rows]]
        if len(rows) == 0:
            return
        if ball.inner:
            for inner in sorted(ball.inner, key=lambda b: -float(self.bound(b, rows).mean())):
                self.visit(tree, inner, rows)
            return
        ids = tree.ids[ball.first : ball.last]
        scores = self.vectors[rows] @ tree.vectors[ball.first : ball.last].T
        row, column = np.nonzero((scores >= self.bars[rows][:, None]) & (ids != self.ids[rows][:, None]))
        if len(row):
            self._merge(rows[row], scores[row, column], ids[column])

    def _merge(self, query: np.ndarray, score: np.ndarray, candidate: np.ndarray) -> None:
        touched = np.zeros(len(self.ids), bool)
        touched[query] = True
        old = touched[self.found[0]]
        merged = [np.concatenate([a[old], b]) for a, b in zip(self.found, (query, score, candidate), strict=True)]
        order = np.lexsort((merged[2], -merged[1], merged[0]))
        query, score, candidate = (part[order] for part in merged)
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.bars[query[last]] = np.maximum(self.bars[query[last]], score[last])
        best = place < self.k
        self.found = tuple(np.concatenate([a[~old], b[best]]) for a, b in zip(self.found, (query, score, candidate), strict=True))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values.reshape(len(table), -1) * SCALE) if len(table) else np.zeros((0, 1))


def _search(queries: DataFrame, candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best k of each query within each group of equal ``keys``."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        ids = left.column("vec_id").to_numpy()
        if len(left) and len(right):
            tree = BallTree(right.column("vec_id").to_numpy(), _matrix(right))
            best = TopK(ids, _matrix(left), left.column("bar").to_numpy().astype(np.float64), k)
            best.visit(tree, tree.root, np.arange(len(ids)))
            found = best.found
        return pa.table({"query_id": ids[found[0]], "vec_id": found[2], "score": found[1].astype(np.int64)})

    pairs = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
    return pairs.applyInArrow(search, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query.

    Both tables need ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored.  Every component x counts as floor(256 x), so
    scores are exact integers.  A candidate with the query's own id is left
    out, and ties go to the smaller id.  Vectors that are null or empty, or
    hold a null or non-finite component, take no part, nor do rows without an
    id; vectors of different lengths are never compared.  A query with fewer
    than k candidates returns all of them.
    """
    limit = F.lit(float("inf"))
    fine = "vec_id is not null and size(embedding) > 0"

    def usable(df: DataFrame) -> DataFrame:
        # An alias of its own keeps the two sides apart when both come from one table.
        own = df.select(F.col("vec_id").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(fine.replace("embedding", "vector"))
        return own.where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))).withColumn("length", F.size("vector"))

    candidates, queries = usable(candidates), usable(queries)
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")
    dealt = candidates.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumn("home", shard).withColumn("block", block)
    keys = ["length", "shard", "block"]
    at_home = stored(_search(queries.withColumnRenamed("home", "shard").withColumn("bar", F.lit(float("-inf"))), dealt, keys, k), "home-shard")
    if shards == 1:
        return _best(at_home, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    bars = at_home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("bar"))
    away = (
        queries.join(bars, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("shard <> home")
    )
    found = at_home.union(_search(away.select("vec_id", "vector", "bar", *keys), dealt, keys, k))
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
