"""Exact top-k inner products by a dual-tree search over cover trees.

Queries and candidates are dealt into blocks that meet pairwise.  In each
meeting both sides are indexed: a node covers its vectors by a centre and a
radius, so the inner product of any two vectors below a pair of nodes is
bounded.  A pair is dropped when its bound is below the worst k-th score of
the query group.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored

LEAF = 128
#: Centres whose distances to all vectors of a node are computed at once.
CENTRES = 32
#: Vectors that a group of queries meets at once, after smaller meetings have raised its k-th scores.
MEETING = 8 * LEAF
NOTHING = np.iinfo(np.int64).min


class Node:
    """Vectors (rows of ``points``) within ``radius`` of ``centre``; leaves have no children."""

    def __init__(self, rows: np.ndarray, points: np.ndarray):
        self.rows = rows
        self.centre = points[rows].mean(axis=0)
        self.radius = float(np.sqrt(((points[rows] - self.centre) ** 2).sum(axis=1).max()))
        self.length = float(np.sqrt(self.centre @ self.centre))
        self.children: list[Node] = []


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Split vectors by centres further apart than half the parent's radius.

    Centres that cover only a few vectors share leaves, and so do equal
    vectors, so the tree stays shallow whatever the data.  No leaf has more
    than LEAF vectors.
    """
    node = Node(np.arange(len(points)) if rows is None else rows, points)
    if len(node.rows) <= LEAF:
        return node
    rest, groups, scattered = node.rows, [], []
    if node.radius == 0:
        rest, scattered = rest[:0], [rest]
    around = points[rest] - node.centre
    while len(rest):
        near = within(around, around[:CENTRES], node.radius / 2)
        free = np.ones(len(rest), dtype=bool)
        for i, covered in enumerate(near):
            if free[i]:
                group = rest[free & covered]
                free &= ~covered
                (groups if len(group) >= LEAF // 4 else scattered).append(group)
        rest, around = rest[free], around[free]
    node.children = [cover_tree(points, group) for group in groups]
    if scattered:
        loose = np.concatenate(scattered)
        node.children += [Node(loose[i:i + LEAF], points) for i in range(0, len(loose), LEAF)]
    return node


def within(points: np.ndarray, centres: np.ndarray, reach: float) -> np.ndarray:
    """For each centre, which points lie no further away than ``reach``; the centres are the first of the points."""
    lengths = np.einsum("ij,ij->i", points, points)
    products = centres @ points.T
    products -= lengths / 2
    near = products >= (lengths[:len(centres), None] - reach ** 2) / 2
    np.fill_diagonal(near, True)
    return near


def leaves(node: Node) -> Iterator[Node]:
    if node.children:
        for child in node.children:
            yield from leaves(child)
    else:
        yield node


def bound(a: Node, b: Node) -> float:
    """No inner product of a vector below ``a`` with one below ``b`` is larger."""
    most = float(a.centre @ b.centre) + a.radius * b.length + b.radius * a.length + a.radius * b.radius
    return most + 1e-6 * (1 + abs(most))


def highest(scores: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every row with their names, from the best down, ties by the smaller name.

    Only what can be among them is put in order: scores above a row's k-th
    highest and, where many are equal to it, those with the k smallest names.
    """
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    reached = scores >= least
    if np.count_nonzero(reached) > 2 * reached.shape[0] * k:
        tied = np.where(scores == least, names, np.iinfo(np.int64).max)
        reached &= (scores > least) | (names <= np.partition(tied, k - 1, axis=1)[:, k - 1, None])
    row, column = np.nonzero(reached)
    scores, names = scores[row, column], names[row, column]
    order = np.lexsort((names, ~scores, row))
    order = order[np.searchsorted(row, np.arange(len(least)))[:, None] + np.arange(k)]
    return scores[order], names[order]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of every query's k best rows, its own left out; missing ones score NOTHING."""
    exact = max(1.0, float(np.abs(queries).max())) * max(1.0, float(np.abs(points).max())) * queries.shape[1] < 2 ** 53
    kind = np.float64 if exact else np.int64
    q, p = queries.astype(np.float64), points.astype(np.float64)
    best = np.full((len(q), k), NOTHING, dtype=np.int64)
    who = np.full((len(q), k), np.iinfo(np.int64).max, dtype=np.int64)
    root = cover_tree(p)
    for group in leaves(cover_tree(q)):
        rows = group.rows
        open_ = [(-bound(group, root), 0, root)]
        serial, room = 1, LEAF
        while open_ and -open_[0][0] >= best[rows, -1].min():
            near = []
            while open_ and len(near) * LEAF < room and -open_[0][0] >= best[rows, -1].min():
                node = heappop(open_)[2]
                if not node.children:
                    near.append(node.rows)
                for child in node.children:
                    heappush(open_, (-bound(group, child), serial, child))
                    serial += 1
            if near:
                found = np.concatenate(near)
                scores = (queries[rows].astype(kind) @ points[found].astype(kind).T).astype(np.int64)
                scores[query_ids[rows][:, None] == ids[found]] = NOTHING
                names = np.broadcast_to(ids[found], scores.shape)
                best[rows], who[rows] = highest(np.hstack([best[rows], scores]), np.hstack([who[rows], names]), k)
                room = min(2 * room, MEETING)
    return who, best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, id_: str = "vec_id", vector: str = "vector",
                       block_rows: int = 32_768) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both tables have an id and a vector of whole numbers without nulls.
    Returns query_id, rank (from 1), the id and score; ties go to the smaller
    id, and a row is never its own neighbour.  Only vectors of equal length
    meet.  Queries and candidates meet block by block, so no task holds more
    than one block of each, and a block's answer is k rows per query.
    """
    data = stored(vectors.select(F.col(id_).alias("id"), F.col(vector).alias("v")), "vectors")
    asked = stored(queries.select(F.col(id_).alias("id"), F.col(vector).alias("v")), "queries")
    across, down = max(16, -(-data.count() // block_rows)), max(1, -(-asked.count() // block_rows))
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.select("id", "v", F.size("v").alias("d"), F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("row"), every(across).alias("column"))
    right = data.select("id", "v", F.size("v").alias("d"), every(down).alias("row"), F.pmod(F.xxhash64("id"), F.lit(across)).cast("int").alias("column"))

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "id": pd.Series(dtype="int64"), "score": pd.Series(dtype="int64")})
        if a.num_rows and b.num_rows and a["d"][0].as_py():
            ids, points = [t["id"].to_numpy() for t in (a, b)], [
                t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1) for t in (a, b)]
            who, score = search(ids[0], points[0], ids[1], points[1], k)
            empty = pd.DataFrame({"query_id": np.repeat(ids[0], k), "id": who.ravel(), "score": score.ravel()})
            empty = empty[empty["score"] != NOTHING]
        return pa.Table.from_pandas(empty, preserve_index=False)

    keys = ["d", "row", "column"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_), "score"))
