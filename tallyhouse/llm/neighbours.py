"""Nearest neighbours by cosine, with a vantage-point tree in each shard of the vectors.

On unit vectors the order of cosines is the order of distances, which obey the triangle
inequality. A tree halves its shard by the distance to one of its vectors, again and
again; a search leaves a half out when the inequality shows that nothing nearer lies in it.
``factor`` relaxes that test: below one, halves that barely reach the best distance so far
are left out too; one restores exact search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 50_000  # vectors in one tree
QUERIES = 20_000  # queries that search a tree together
LEAF = 256
LOPSIDED = 16  # a half with a smaller share of the vectors than one in so many isn't split off
DIGITS = 12  # cosines that agree to so many decimals are ties


@dataclass
class Node:
    """The vectors ``rows``, halved at ``radius`` around ``center`` unless it is a leaf."""

    rows: np.ndarray
    center: np.ndarray | None = None
    radius: float = 0.0
    near: "Node | None" = None
    far: "Node | None" = None


def build(unit: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over ``unit[rows]``. Vectors that a sphere hardly parts, such as equal or
    equally distant ones, share a leaf however many they are, which bounds the tree's depth.
    """
    if len(rows) <= LEAF:
        return Node(rows)
    center = unit[rows[len(rows) // 2]]
    distance = _distance(unit[rows] @ center)
    radius = float(np.median(distance))
    near = distance <= radius
    if near.all():
        near = distance < radius
    if min(near.sum(), (~near).sum()) < len(rows) / LOPSIDED:
        return Node(rows)
    return Node(rows, center, radius, build(unit, rows[near]), build(unit, rows[~near]))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Search:
    """The ``k`` best vectors so far of each query, as the tree is walked."""

    def __init__(self, unit: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, factor: float):
        self.unit, self.ids, self.queries, self.own = unit, ids, queries, own
        self.k, self.factor = k, factor
        self.score = np.full((len(queries), k), -np.inf)
        self.row = np.full((len(queries), k), -1)

    def walk(self, node: Node, which: np.ndarray) -> None:
        """Lets the queries ``which`` search below ``node``, each its own half first."""
        if not len(which):
            return
        if node.center is None:
            for begin in range(0, len(node.rows), 4096):
                self._compare(node.rows[begin : begin + 4096], which)
            return
        distance = _distance(self.queries[which] @ node.center)
        inside = distance <= node.radius
        self.walk(node.near, which[inside])
        self.walk(node.far, which[~inside])
        worst = _distance(self.score[which, -1]) * self.factor + 1e-9
        reaches = np.abs(distance - node.radius) <= worst
        self.walk(node.far, which[inside & reaches])
        self.walk(node.near, which[~inside & reaches])

    def _compare(self, rows: np.ndarray, which: np.ndarray) -> None:
        for begin in range(0, len(which), 1024):
            some = which[begin : begin + 1024]
            score = np.round(self.queries[some] @ self.unit[rows].T, DIGITS)
            score[self.ids[rows][None, :] == self.own[some][:, None]] = -np.inf
            score = np.hstack([self.score[some], score])
            row = np.hstack([self.row[some], np.broadcast_to(rows, (len(some), len(rows)))])
            order = np.lexsort((self.ids[row], -score), axis=1)[:, : self.k]
            self.score[some] = np.take_along_axis(score, order, 1)
            self.row[some] = np.take_along_axis(row, order, 1)


def _search(k: int, factor: float):
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not len(points) or not len(queries):
            return pa.table(empty)

        def matrix(table: pa.Table) -> np.ndarray:
            flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return flat.astype(np.float64, copy=True).reshape(len(table), -1)

        def lengths_of(vectors: np.ndarray) -> np.ndarray:
            """The vectors' lengths; those whose squares leave the range of numbers are scaled first."""
            with np.errstate(over="ignore", under="ignore"):
                lengths = np.linalg.norm(vectors, axis=1)
                odd = ~((lengths > 1e-150) & (lengths < 1e150))
                vectors[odd] /= np.abs(vectors[odd]).max(axis=1, keepdims=True)
                lengths[odd] = np.linalg.norm(vectors[odd], axis=1)
            return lengths

        points = points.sort_by("vec_id")
        vectors, asked = matrix(points), matrix(queries)
        sizes, lengths = lengths_of(vectors), lengths_of(asked)
        unit = vectors / sizes[:, None]
        ids, own = points.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        search = Search(unit, ids, asked / lengths[:, None], own, k, factor)
        search.walk(build(unit, np.arange(len(ids))), np.arange(len(own)))
        query, rank = np.nonzero(np.isfinite(search.score))
        row = search.row[query, rank]
        exact = np.einsum("ij,ij->i", asked[query], vectors[row]) / (lengths[query] * sizes[row])
        return pa.table({"query_id": own[query], "vec_id": ids[row], "score": exact})

    return run


def usable(vector: str) -> Column:
    """Whether a vector is there, has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for every id that ``is_query``.

    Columns: query_id, rank from 1, vec_id, score (the cosine in double precision). A query
    never finds rows of its own id; ties go to the smaller vec_id; rows with a null id or a
    vector that is not ``usable`` take no part, and only vectors of one length compare. Of
    repeated query ids the smallest vector asks. Every block of queries meets every shard once.
    Without vectors or queries there are no rows.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("length"),
    )
    asking = rows.filter(is_query).groupBy("vec_id").agg(F.min_by(F.struct("vector", "length"), "vector").alias("q"))
    asking = asking.select(F.col("vec_id").alias("query_id"), "q.vector", "q.length")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    shards, blocks = sizes["rows"] // SHARD + 1, sizes["queries"] // QUERIES + 1
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("query_id"), F.lit(blocks))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    keys = ("length", "shard", "block")
    points = rows.withColumn("shard", shard).withColumn("block", every(blocks)).groupBy(*keys)
    asked = asking.withColumn("block", block).withColumn("shard", every(shards)).groupBy(*keys)
    found = points.cogroup(asked).applyInArrow(_search(k, factor), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
