"""Exact top-k inner-product search with two cover trees.

Vectors and queries are dealt into blocks; each pair of blocks is searched on
its own and the best of all blocks are merged.  Inside a pair both sides have
a cover tree.  No product of a query node and a vector node exceeds

    cq.cv + |cq| rv + |cv| rq + rq rv

for centres c and covering radii r, so a pair of nodes is skipped once that is
below the worst k-th score among the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.session import require_checkpoint_dir

LEAF = 256
QUERIES_PER_BLOCK = 2048
VECTORS_PER_BLOCK = 16384


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray | None = None, reach: float | None = None) -> Node:
    """Each level covers a node's points by centres that lie over ``reach``
    apart, and halves the reach.  Where points are too scattered for that to
    gather any, the node stays a leaf."""
    rows = np.arange(len(x)) if rows is None else rows
    centre = x[rows[0]]
    away = np.sqrt(((x[rows] - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max()) * (1 + 1e-9))
    reach = node.radius / 2 if reach is None else min(reach, node.radius / 2)
    while len(rows) > LEAF and reach > 1e-6 * node.radius:
        left, groups = rows, []
        while len(left) and len(groups) <= len(rows) // LEAF * 4:
            near = ((x[left] - x[left[0]]) ** 2).sum(1) <= reach * reach
            near[0] = True
            groups.append(left[near])
            left = left[~near]
        if len(left):
            break                       # scattered: most centres cover next to nothing
        if len(groups) > 1:
            node.children = [cover_tree(x, g, reach / 2) for g in groups]
            break
        reach /= 2
    return node


class _Search:
    """The k best of ``vectors`` for each of ``queries``; ids ascend."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.q, self.qid, self.v, self.id, self.k = queries, query_ids, vectors, ids, k
        # a score and a place in one number: higher score first, then smaller id
        self.best = np.full((len(queries), k), np.iinfo(np.int64).min)

    def worst(self, node: Node) -> float:
        low = self.best[node.rows, 0].min()
        return -np.inf if low == np.iinfo(np.int64).min else low // len(self.v)

    def visit(self, a: Node, b: Node) -> None:
        pairs = [(self.bound(x, y), i, x, y) for i, (x, y) in enumerate(
            (x, y) for x in a.children or [a] for y in b.children or [b])]
        for bound, _, x, y in sorted(pairs, key=lambda p: (-p[0], p[1])):
            if bound < self.worst(x):
                continue
            if x.children or y.children:
                self.visit(x, y)
            else:
                self.compare(x.rows, y.rows)

    @staticmethod
    def bound(a: Node, b: Node) -> float:
        na, nb = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        most = a.centre @ b.centre + na * b.radius + nb * a.radius + a.radius * b.radius
        return float(most + 1e-9 * (na + a.radius) * (nb + b.radius) + 1)

    def compare(self, rows: np.ndarray, places: np.ndarray) -> None:
        for at in range(0, len(places), 4096):
            part = places[at:at + 4096]
            score = (self.q[rows] @ self.v[part].T).astype(np.int64)
            keyed = score * len(self.v) + (len(self.v) - 1 - part)
            keyed[self.qid[rows][:, None] == self.id[part]] = np.iinfo(np.int64).min
            both = np.concatenate([self.best[rows], keyed], axis=1)
            self.best[rows] = np.sort(np.partition(both, -self.k, axis=1)[:, -self.k:], axis=1)

    def result(self) -> pd.DataFrame:
        row, _ = found = np.nonzero(self.best > np.iinfo(np.int64).min)
        keyed = self.best[found]
        return pd.DataFrame({"query_id": self.qid[row], "vec_id": self.id[len(self.v) - 1 - keyed % len(self.v)],
                             "score": keyed // len(self.v)})


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Exact top k within one pair of blocks; both have id and x."""
    vectors = vectors.sort_values("id")
    width = max(map(len, [*queries.x, *vectors.x]))
    fill = lambda col: np.array([np.pad(np.asarray(v, float), (0, width - len(v))) for v in col]).reshape(len(col), width)
    search = _Search(fill(queries.x), queries.id.to_numpy(), fill(vectors.x), vectors.id.to_numpy(), k)
    q, v = cover_tree(search.q), cover_tree(search.v)
    if q.children or v.children:
        search.visit(q, v)
    else:
        search.compare(q.rows, v.rows)
    return search.result()


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """id and x = floor(scale * component), for vectors whose components are all
    finite numbers."""
    x = F.col(vector_col)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return (table.where(x.isNotNull() & F.col(id_col).isNotNull() & F.forall(x, finite))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def top_inner_products(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other
    row: query_id, ``rank`` from 1, vec_id, ``score``; ties go to the smaller id.

    Vectors are rounded down to 1/``scale``.  Null vectors and ids and vectors
    with null or non-finite components take no part; a shorter vector counts
    as ending in zeros.  A row is no neighbour of its own id.  Sums must stay
    below 2^53 / rows of a block, as they do for vectors of moderate length.
    """
    require_checkpoint_dir(table.sparkSession)
    vectors = usable_vectors(table.where(F.col(id_col).isNotNull()), id_col, vector_col, scale).checkpoint()
    asked = usable_vectors(table.where(is_query), id_col, vector_col, scale)
    count, queries = vectors.count(), asked.count()
    query_blocks, vector_blocks = -(-queries // QUERIES_PER_BLOCK) or 1, -(-count // VECTORS_PER_BLOCK) or 1
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("id", "x", own(query_blocks).alias("a")).withColumn("b", every(vector_blocks))
    right = vectors.select("id", "x", own(vector_blocks).alias("b")).withColumn("a", every(query_blocks))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(q, v, k)

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
