"""Approximate nearest neighbours with vantage-point trees.

The vectors are dealt to shards of bounded size and every shard gets a tree: each
node splits its vectors at the median distance from a vantage point.  A search
leaves out a side that the triangle inequality proves too far away, and relaxes
that proof by a factor: with factor 1 the result is exact, larger factors skip
sides that could hold only slightly nearer vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm.tables import read
from cdrscope.llm.vectors import matrix, ranked, usable

LEAF = 128
SHARD_VECTORS = 16384
QUERY_BLOCK = 2048
RELAXATION = 1.5


class VantagePointTree:
    """A tree over the rows of ``vectors``; ``ids`` break ties and must be distinct from queries' own."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self._ids, self._vectors = ids, vectors
        self._root = self._build(np.arange(len(ids)), leaf)

    def _build(self, rows: np.ndarray, leaf: int) -> tuple:
        if len(rows) <= leaf:
            return (rows,)
        # The vector farthest from the first one lies at the edge, which splits best.
        start = self._vectors[rows] - self._vectors[rows[0]]
        point = self._vectors[rows[np.einsum("ij,ij->i", start, start).argmax()]]
        away = np.sqrt(((self._vectors[rows] - point) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        inner, outer = order[:half], order[half:]
        return (point, away[inner[-1]], away[outer[0]],
                self._build(rows[inner], leaf), self._build(rows[outer], leaf))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               relaxation: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest of each query but itself: query row, vector row, distance."""
        n = len(queries)
        found = np.full((n, k), -1)
        distance = np.full((n, k), np.inf)

        def visit(node: tuple, active: np.ndarray, greedy: bool) -> None:
            if not len(active):
                return
            if len(node) == 1:
                self._scan(node[0], active, query_ids, queries, found, distance)
                return
            point, inner, outer, near, far = node
            away = np.sqrt(((queries[active] - point) ** 2).sum(axis=1))
            if greedy:
                closer = away - inner <= outer - away
                visit(near, active[closer], True)
                visit(far, active[~closer], True)
                return
            # Relaxed, a side counts as too far already at 1 / relaxation of the k-th distance.
            reach = distance[active, -1] / relaxation
            visit(near, active[away - inner <= reach], False)
            reach = distance[active, -1] / relaxation
            visit(far, active[outer - away <= reach], False)

        # Down to each query's own leaf first: its distances bound the real search.
        visit(self._root, np.arange(n), True)
        visit(self._root, np.arange(n), False)
        query, place = np.nonzero(found >= 0)
        return query, found[query, place], distance[query, place]

    def _scan(self, rows: np.ndarray, active: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              found: np.ndarray, distance: np.ndarray) -> None:
        """Merge the vectors ``rows`` into the best lists of the ``active`` queries."""
        k = found.shape[1]
        for at in range(0, len(active), 256):
            own = active[at:at + 256]
            apart = np.sqrt(((queries[own, None] - self._vectors[rows]) ** 2).sum(axis=2))
            taken = (found[own, :, None] == rows).any(axis=1) | (query_ids[own, None] == self._ids[rows])
            apart[taken] = np.inf
            both = np.concatenate([distance[own], apart], axis=1)
            index = np.concatenate([found[own], np.broadcast_to(rows, apart.shape)], axis=1)
            order = np.lexsort((self._ids[index], both), axis=1)[:, :k]
            distance[own] = np.take_along_axis(both, order, axis=1)
            found[own] = np.where(np.isinf(distance[own]), -1, np.take_along_axis(index, order, axis=1))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, relaxation: float = RELAXATION,
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding; the result has query_id, rank (from 1),
    vec_id and score, the Euclidean distance in double precision; ties go to the
    smaller vec_id.  Every row is indexed.  Vectors that are null, empty, zero or
    hold null or non-finite components take no part; vectors of another length
    than a query's aren't its candidates; rows that share an id are all kept, and
    none of them is another's neighbour.  With fewer than ``k`` candidates all
    are returned, and an empty table gives no rows.

    Each shard's tree answers all queries, a block at a time; the best of a shard
    are then merged per query, so a task holds one shard and one block.
    """
    rows = usable(vectors, zero=False).withColumn("size", F.size("embedding"))
    sizes = rows.groupBy("size").count().collect()
    if not sizes:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score"))
    shards = max(1, -(-sum(row["count"] for row in sizes) // shard_vectors))
    # Queries go to every shard in blocks; a block and a shard meet in one task.
    blocks = max(1, -(-rows.where(is_query).count() // QUERY_BLOCK))
    data = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)))
            .withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))).withColumn("asks", F.lit(False)))
    queries = (rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
               .withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
               .withColumn("asks", F.lit(True)))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        vector, ids = matrix(table.column("embedding")), table.column("vec_id").to_numpy()
        tree = VantagePointTree(ids[~asks], vector[~asks])
        query, row, distance = tree.search(ids[asks], vector[asks], k, relaxation)
        return pa.table({"query_id": ids[asks][query], "vec_id": ids[~asks][row], "score": distance})

    found = (data.unionByName(queries).groupBy("shard", "block", "size")
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    return ranked(found, F.col("score"), k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
