"""Exact search for the vectors with the greatest inner products, by ball trees.

The vectors are dealt into shards, each with a tree of balls that halve again and
again. No vector in a ball can score over ``query . center + |query| * radius``. A
search takes balls in order of this bound and ends when the best one left is
under the k-th best score so far. Each query first searches one shard; the k-th
score found there goes with it to all other shards as the one to beat.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.session import checkpoint_root

SHARD_VECTORS = 16_384
LEAF = 128


class BallTree:
    """Balls around the rows of ``vectors`` (whole numbers, as float64)."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(vectors))
        self.begin, self.end, self.children, centers, radii = [], [], [], [], []
        todo = [(0, len(vectors), -1)]
        while todo:
            i, j, parent = todo.pop()
            rows = vectors[self.order[i:j]]
            center = rows.mean(0)
            away = np.sqrt(((rows - center) ** 2).sum(1))
            me = len(self.begin)
            if parent >= 0:
                self.children[parent].append(me)
            self.begin.append(i)
            self.end.append(j)
            self.children.append([])
            centers.append(center)
            radii.append(away.max())
            if j - i > leaf and away.max() > 0:
                one = rows[away.argmax()]
                other = rows[((rows - one) ** 2).sum(1).argmax()]
                middle = (j - i) // 2
                self.order[i:j] = self.order[i:j][np.argpartition(rows @ (other - one), middle)]
                todo += [(i, i + middle, me), (i + middle, j, me)]
        self.centers, self.radii, self.vectors = np.array(centers), np.array(radii), vectors[self.order]

    def search(self, query: np.ndarray, k: int, floor: float, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows that score ``floor`` or more, ties to the smaller id.

        ``ids`` go by ``order``.
        """
        bound = self.centers @ query + np.sqrt(query @ query) * self.radii
        bound += 1e-9 * np.abs(bound) + 1e-6  # never under the true bound for rounding
        heap = [(-bound[0], 0)]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bound[child], child))
                continue
            part = slice(self.begin[node], self.end[node])
            scores = self.vectors[part] @ query
            good = scores >= floor
            best_ids, best = np.concatenate([best_ids, ids[part][good]]), np.concatenate([best, scores[good]])
            if len(best) >= k:
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
                floor = max(floor, best[-1])
        return best_ids, best


def _matrix(column: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows and values of the vectors of each length."""
    column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy().astype(np.float64)
    start = np.cumsum(size) - size
    return {
        int(n): (rows, flat[(start[rows][:, None] + np.arange(n)).ravel()].reshape(len(rows), n))
        for n in np.unique(size[size > 0])
        for rows in [np.flatnonzero(size == n)]
    }


def _searched(_, vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(vectors) and len(queries):
        asked, floors, numbers = _matrix(queries["vector"]), queries["floor"].to_numpy(), queries["query"].to_numpy()
        ids = vectors["id"].to_numpy()
        for n, (rows, values) in _matrix(vectors["vector"]).items():
            if n in asked:
                tree = BallTree(values)
                here = ids[rows][tree.order]
                for row, query in zip(*asked[n], strict=True):
                    near, scores = tree.search(query, k, floors[row], here)
                    found.append((np.full(len(near), numbers[row]), near, scores))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(("query", "id", "score"), columns, strict=True)})


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` best partners of every query among all other rows of ``vectors``.

    ``vectors`` needs id (long) and vector (array of whole numbers under 2**53 in all
    products); ``is_query`` is a condition on its columns. Returns query_id, rank
    (from 1), id, score; ties go to the smaller id. Fewer rows come back if there are
    fewer. Null and empty vectors and null ids take no part; vectors of different
    lengths don't meet. A query's own row is left out once, so a repeat of it counts.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.where("id is not null and size(vector) > 0").select(
        F.col("id").cast("long"), F.col("vector").cast("array<double>"), F.expr(is_query).alias("asks")
    )
    shards = -(-rows.count() // SHARD_VECTORS) or 1
    sharded = rows.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"))
    own = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x).cast("long")
    queries = (
        rows.where("asks")
        .select(F.monotonically_increasing_id().alias("query"), F.col("id").alias("query_id"), "vector", own.alias("own"))
        .checkpoint()
    )

    def search(asked: DataFrame) -> DataFrame:
        both = sharded.groupBy("shard").cogroup(asked.select("query", "vector", "floor", "shard").groupBy("shard"))
        # One more than asked for: the query's own row may be among them.
        return both.applyInArrow(lambda key, v, q: _searched(key, v, q, k + 1), "query long, id long, score long")

    home = F.pmod("query", F.lit(shards)).cast("int")
    found = search(queries.withColumns({"floor": F.lit(float("-inf")), "shard": home}))
    if shards > 1:
        found = found.checkpoint()
        kth = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).cast("double").alias("kth"))
        others = queries.join(kth, "query", "left").select(
            "query", "vector", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"),
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        )
        found = found.union(search(others.where(F.col("shard") != F.pmod("query", F.lit(shards)))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    is_own = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    ranked = found.join(queries.drop("vector"), "query").withColumn("place", F.row_number().over(best))
    mine = F.min(F.when(is_own, F.col("place"))).over(Window.partitionBy("query"))
    others = ranked.withColumn("mine", mine).where("mine is null or place != mine")
    rank = F.col("place") - F.coalesce((F.col("mine") < F.col("place")).cast("int"), F.lit(0))
    return others.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
