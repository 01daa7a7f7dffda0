"""Exact search for the highest inner products with an M-tree.

Vectors get one more coordinate that makes them equally long; the highest inner
product with a query is then the nearest vector.  Each block of vectors is
indexed in an M-tree: pages of vectors, and above them pages of nodes, each
with a covering radius and its distance to the node above.  A search takes the
most promising node first and leaves out what the triangle inequality rules
out, mostly without computing a distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a leaf, and nodes below a node.
PAGE = 64
FANOUT = 16

#: Vectors that one task indexes, and queries that it answers, about.
BLOCK = 16_384
QUERY_BLOCK = 4_096

#: Largest size of a component.  Inner products are then exact in 64-bit floating point.
LARGEST = 4096.0

NO_SCORE, NO_ID = np.iinfo(np.int64).min // 2, np.iinfo(np.int64).max


@dataclass
class Node:
    """A routing vector, the radius that covers all below it, and its distance to the node above."""

    center: np.ndarray
    radius: float
    to_parent: float
    children: list[Node] = field(default_factory=list)
    rows: np.ndarray | None = None
    row_distances: np.ndarray | None = None


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(axis=1))


def build(points: np.ndarray, rows: np.ndarray, parent: np.ndarray | None, rng: np.random.Generator) -> Node:
    """An M-tree over ``points[rows]``."""
    own = points[rows]
    center = own[np.argmin(distances(own, own.mean(axis=0)))]
    away = distances(own, center)
    node = Node(center, float(away.max()), 0.0 if parent is None else float(np.sqrt(((center - parent) ** 2).sum())))
    if len(rows) <= PAGE:
        node.rows, node.row_distances = rows, away
        return node
    pivots = own[rng.choice(len(rows), FANOUT, replace=False)]
    nearest = (((pivots**2).sum(axis=1))[None, :] - 2 * own @ pivots.T).argmin(axis=1)
    groups = [rows[nearest == g] for g in range(FANOUT) if (nearest == g).any()]
    if max(map(len, groups)) > 0.9 * len(rows):  # many equal vectors: any split is as good
        groups = np.array_split(rows, FANOUT)
    node.children = [build(points, g, center, rng) for g in groups]
    return node


class HighestProducts:
    """The k highest (score, smaller id first) found so far for every query."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), NO_SCORE)
        self.ids = np.full((queries, k), NO_ID)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], ids], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries], self.ids[queries] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: int, k: int) -> HighestProducts:
    """For every query its k highest inner products among whole-number ``vectors``; rows with the query's own id are left out.

    ``longest`` is the largest squared length of any vector.  All queries go
    down the tree together; each drops out of a branch that its own bound rules out.
    """
    found = HighestProducts(len(queries), k)
    lengths = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(longest - lengths, 0))]).astype(np.float64)
    asked = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float64)
    norms = (queries.astype(np.float64) ** 2).sum(axis=1) + longest
    slack = 1e-6 * np.sqrt(norms.max(initial=1.0))
    root = build(points, np.arange(len(points)), None, np.random.default_rng(len(points)))

    def reach() -> np.ndarray:
        """Farthest distance at which a vector could still be among a query's best."""
        known = found.ids[:, -1] < NO_ID
        return np.where(known, np.sqrt(np.maximum(norms - 2.0 * np.where(known, found.scores[:, -1], 0), 0)), np.inf) + slack

    everyone = np.arange(len(queries))
    waiting = [(0.0, 0, root, everyone, distances(asked, root.center))]
    pushed = 1
    while waiting:
        _, _, node, active, to_node = heapq.heappop(waiting)
        limit = reach()[active]
        left = to_node - node.radius <= limit
        active, to_node, limit = active[left], to_node[left], limit[left]
        if not len(active):
            continue
        if node.rows is not None:
            near = np.abs(to_node[:, None] - node.row_distances[None, :]) <= limit[:, None]
            rows = node.rows[near.any(axis=0)]
            scores = (asked[active, :-1] @ points[rows, :-1].T).round().astype(np.int64)
            own = query_ids[active][:, None] == ids[rows][None, :]
            found.add(active, np.where(own, NO_SCORE, scores), np.where(own, NO_ID, ids[rows][None, :]))
            continue
        for child in node.children:
            # The stored distance to the parent bounds the child's without computing it.
            maybe = np.abs(to_node - child.to_parent) - child.radius <= limit
            if maybe.any():
                to_child = np.sqrt(np.maximum(((asked[active[maybe]] - child.center) ** 2).sum(axis=1), 0))
                heapq.heappush(waiting, (float((to_child - child.radius).min()), pushed, child, active[maybe], to_child))
                pushed += 1
    return found


def quantized(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector``: each component x as floor(256 * x).

    Vectors that are NULL or hold NULL, NaN, an infinity or a component beyond
    LARGEST are left out.
    """
    values = F.transform(vector_column, lambda x: x.cast("double"))
    usable = F.col(vector_column).isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    whole = F.transform(values, lambda x: F.floor(x * 256))
    return vectors.where(F.coalesce(usable, F.lit(False)) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("id"), whole.alias("vector"))


def top_products(vectors: DataFrame, is_query: str, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every row that meets ``is_query`` (a condition on ``id``), the k rows of the highest inner product.

    Columns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and fewer rows come back if there are fewer.  A row is
    never its own result; of rows with one id, the least vector counts.  Vectors
    are only compared with equally long ones.  An empty table gives no rows.
    """
    rows = quantized(vectors, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector"))
    size = rows.agg(F.count("*"), F.count(F.when(F.expr(is_query), 1)), F.max(F.aggregate("vector", F.lit(0).cast("bigint"), lambda a, x: a + x * x))).first()
    blocks, query_blocks, longest = -(-size[0] // BLOCK) or 1, -(-size[1] // QUERY_BLOCK) or 1, size[2] or 0
    # Every block of queries meets every block of vectors once.
    block, query_block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, query_blocks))
    every, every_query = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, query_blocks))
    candidates = rows.select("id", "vector", F.lit(False).alias("asks"), block.alias("block"), every_query.alias("query_block"))
    queries = rows.where(is_query).select("id", "vector", F.lit(True).alias("asks"), query_block.alias("query_block"), every.alias("block"))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        matrix, ids = np.array(group["vector"].tolist(), dtype=np.int64), group["id"].to_numpy()
        if not asks.any() or asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        found = search(matrix[~asks], ids[~asks], matrix[asks], ids[asks], longest, k)
        real = found.scores > NO_SCORE
        return pd.DataFrame({"query_id": np.repeat(ids[asks], real.sum(axis=1)), "vec_id": found.ids[real], "score": found.scores[real]})

    found = candidates.unionByName(queries).groupBy("block", "query_block", F.size("vector")).applyInPandas(best, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "id % 50 = 0", 5)
