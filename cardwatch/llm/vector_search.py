"""Exact top-k search by inner product with a dual-tree search over cover trees.

Vectors lie in blocks, spread over tasks; queries lie in blocks too, and every
query block meets every data block once. Within a task both get a cover tree:
each node knows how far its farthest member is. For a pair of nodes this
bounds the inner product of any query with any vector below them; the pair is
left out if the bound is below the worst score that its queries hold so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of a block.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000
#: Members that a node holds without children, and children that it has at most.
LEAF, FANOUT = 256, 8


@dataclass
class Node:
    """Members ``rows`` within ``radius`` of ``center``; a leaf has no children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A tree whose children halve the covering radius, as far as ``FANOUT`` centers can."""
    center = points[rows].mean(axis=0)
    away = np.sqrt(((points[rows] - center) ** 2).sum(axis=1))
    node = Node(rows, center, float(away.max(initial=0)), [])
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    far = int(away.argmax())
    for i in range(FANOUT):
        d = np.sqrt(((points[rows] - points[rows[far]]) ** 2).sum(axis=1))
        owner[d < nearest] = i
        nearest = np.minimum(nearest, d)
        far = int(nearest.argmax())
        if i and nearest[far] <= node.radius / 2 or nearest[far] == 0:
            break
    parts = [rows[owner == i] for i in range(FANOUT)]
    if max(map(len, parts)) < len(rows):
        node.children = [cover_tree(points, p) for p in parts if len(p)]
    return node


class _Search:
    """The best ``k`` vectors so far of every query of a task."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(self, q: Node, x: Node) -> float:
        a, b = np.sqrt(q.center @ q.center), np.sqrt(x.center @ x.center)
        top = q.center @ x.center + a * x.radius + b * q.radius + q.radius * x.radius
        return top + 1e-9 * (a + q.radius) * (b + x.radius)

    def meet(self, q: Node, x: Node) -> None:
        if self.bound(q, x) < self.scores[q.rows, -1].min():
            return
        if x.children:
            for child in sorted(x.children, key=lambda c: -(q.center @ c.center)):
                self.meet(q, child)
        elif q.children:
            for child in q.children:
                self.meet(child, x)
        else:
            self.compare(q.rows, x.rows)

    def compare(self, q: np.ndarray, x: np.ndarray) -> None:
        scores = self.queries[q] @ self.points[x].T
        scores[self.query_ids[q][:, None] == self.ids[x]] = -np.inf
        hopeful = scores.max(axis=1) >= self.scores[q, -1]
        q, scores = q[hopeful], scores[hopeful]
        scores = np.hstack([self.scores[q], scores])
        found = np.hstack([self.found[q], np.broadcast_to(self.ids[x], (len(q), len(x)))])
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[q] = np.take_along_axis(scores, order, axis=1)
        self.found[q] = np.take_along_axis(found, order, axis=1)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    out = np.zeros((len(lists), width))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


_FOUND = "query_id long, vec_id long, score long"


def _best(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """The best ``k`` vectors of one data block for each query of one block."""
    search = None
    if queries.num_rows and data.num_rows:
        width = max(int(t.column("v").combine_chunks().value_lengths().to_numpy().max()) for t in (queries, data))
        q, x = _matrix(queries.column("v"), width), _matrix(data.column("v"), width)
        search = _Search(q, queries.column("vec_id").to_numpy(), x, data.column("vec_id").to_numpy(), k)
        search.meet(cover_tree(q, np.arange(len(q))), cover_tree(x, np.arange(len(x))))
    if search is None:
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    row, place = np.nonzero(np.isfinite(search.scores))
    return pa.table({"query_id": search.query_ids[row], "vec_id": search.found[row, place], "score": search.scores[row, place].astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best other rows of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are scaled and
    rounded down to whole numbers, whose inner product is the score; ties go
    to the smaller id. Scores are exact up to 2**53. Rows without an id or
    vector, or with a component that is NULL or not finite, take no part; a
    shorter vector counts as ending in zeros. Rows that share a query's id are
    not its neighbours. With fewer other rows than ``k``, a query gets all.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), is_query.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    x_blocks, q_blocks = -(-total // BLOCK_ROWS) or 1, -(-asking // BLOCK_QUERIES) or 1

    def block(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = rows.select("vec_id", "v", block(x_blocks, 1).alias("xb"), every(q_blocks).alias("qb"))
    queries = rows.where("asks").select("vec_id", "v", block(q_blocks, 2).alias("qb"), every(x_blocks).alias("xb"))
    met = queries.groupBy("qb", "xb").cogroup(data.groupBy("qb", "xb")).applyInArrow(partial(_best, k=k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
