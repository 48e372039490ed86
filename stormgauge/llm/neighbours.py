"""Nearest neighbours by largest inner product, from vantage-point trees.

Vectors are dealt to shards, each small enough for one task, and every shard gets its own tree. One more
component gives all vectors of a shard the same length, after which the largest inner product is the
smallest distance, so the triangle inequality can rule out subtrees. ``slack`` scales the distance to the
worst neighbour found so far in that test: 1 makes the search exact, less prunes more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgauge.llm.tables import read

NEAREST = 20
SLACK = 0.5
#: Vectors in a shard, and queries that are sent to it at once.
SHARD, BLOCK = 8192, 8192
LEAF = 256


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, rounded so that equal vectors tie wherever they stand."""
    return np.round(queries @ vectors.T, 12)


class Tree:
    """A vantage-point tree over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        length = (vectors**2).sum(1)
        self.vectors = vectors
        self.top = length.max(initial=0)
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.top - length, 0))])
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        far = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        point = self.points[rows[int(far.argmax())]]
        far = np.linalg.norm(self.points[rows] - point, axis=1)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2  # by rank, so that copies of one vector split as well
        near, rest = rows[order[:half]], rows[order[half:]]
        return point, far[order[half - 1]], far[order[half]], self._build(np.sort(near)), self._build(np.sort(rest))

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, slack: float):
        """The k best rows for each query and their scores; ``own`` is the id that a query leaves out.
        Missing ones have a score of minus infinity. Ties go to the smaller id."""
        best = np.full((len(queries), k), -np.inf)
        rows = np.zeros((len(queries), k), np.int64)
        points = np.column_stack([queries, np.zeros(len(queries))])
        length = (queries**2).sum(1)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                score = _scores(queries[who], self.vectors[node])
                score[own[who][:, None] == ids[node]] = -np.inf
                new = (score >= best[who, -1:]).any(1)
                who, score = who[new], score[new]
                score = np.concatenate([best[who], score], 1)
                row = np.concatenate([rows[who], np.broadcast_to(node, (len(who), len(node)))], 1)
                order = np.lexsort((ids[row], -score), axis=1)[:, :k]
                best[who], rows[who] = np.take_along_axis(score, order, 1), np.take_along_axis(row, order, 1)
                return
            point, inner, outer, near, rest = node
            far = np.linalg.norm(points[who] - point, axis=1)
            inside = far <= (inner + outer) / 2
            for first in (True, False):
                # The nearer half first, then the other one where it can still hold something better.
                reach = slack * np.sqrt(np.maximum(length[who] + self.top - 2 * best[who, -1], 0))
                visit(near, who[inside if first else ~inside & (far - reach <= inner)])
                reach = slack * np.sqrt(np.maximum(length[who] + self.top - 2 * best[who, -1], 0))
                visit(rest, who[~inside if first else inside & (far + reach >= outer)])

        visit(self.root, np.arange(len(queries)))
        return best, rows


def _search(k: int, slack: float):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        stack = lambda t: np.array(t.column("vector").combine_chunks().flatten(), float).reshape(t.num_rows, -1)
        none = np.zeros(0, np.int64)
        out = none, none, none.astype(float)
        if vectors.num_rows and queries.num_rows:
            vectors, names = vectors.sort_by("id"), queries.column("id").to_numpy()
            ids, table, asked = vectors.column("id").to_numpy(), stack(vectors), stack(queries)
            best, rows = Tree(table).search(asked, names, ids, k, slack)
            query, place = np.nonzero(best > -np.inf)
            found = rows[query, place]
            out = names[query], ids[found], (asked[query] * table[found]).sum(1)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, out))))

    run.__annotations__ = {"vectors": pa.Table, "queries": pa.Table, "return": pa.Table}
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``id, size, vector`` (doubles) of the rows that can be compared: an id, and a vector that is not
    null, empty or zero and has no null or non-finite component."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad & F.exists("vector", lambda x: x != 0))
            .select("id", F.size("vector").alias("size"), "vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, slack: float = SLACK) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest ``vectors`` of each of the ``queries`` (both
    ``vec_id``, ``embedding``), leaving out those with the query's own id.

    Vectors that can't be compared (:func:`usable`) take no part, and only vectors of equal length are
    compared. Of rows that repeat an id and a vector one counts. Fewer candidates give fewer rows.
    """
    vectors, queries = usable(vectors).distinct(), usable(queries).distinct()
    shards = max(1, -(-vectors.count() // SHARD))
    blocks = max(1, -(-queries.count() // BLOCK))
    deal = lambda col, n: F.pmod(F.xxhash64(col), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumn("shard", deal("id", shards)).select("*", all_of(blocks).alias("block"))
    queries = queries.withColumn("block", deal("id", blocks)).select("*", all_of(shards).alias("shard"))
    key = ["size", "shard", "block"]
    found = (vectors.groupBy(*key).cogroup(queries.groupBy(*key))
             .applyInArrow(_search(k, slack), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    vectors = read(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
