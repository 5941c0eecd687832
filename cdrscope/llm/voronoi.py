"""Exact top-k search by inner product as a Voronoi join.

Pivots cut the space into cells; every vector belongs to the cell of its nearest
pivot.  A small summary of the cells (the smallest distances to the pivot) gives
each group of queries a score that its k-th result reaches at least.  A vector
is sent to a group only if its distance to its pivot allows a score as high as
that, so most of the join's copies are never made, and each group is then solved
on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm.tables import read
from cdrscope.llm.vectors import best, matrix, ranked, usable

PIVOTS = 64
GROUP_QUERIES = 2048
BLOCK_VECTORS = 16384
# Bounds are compared with this much slack, relative to their size, for rounding.
SLACK = 1e-9


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and the distance to it."""
    squares = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    cell = squares.argmin(axis=1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(axis=1))


def _lower_bounds(queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, cell: np.ndarray,
                  away: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Scores that each query's k-th result reaches: vectors near a pivot score nearly as it does."""
    if len(cell) < k:
        return np.full(len(queries), -np.inf)
    norms = np.sqrt((queries ** 2).sum(axis=1))
    least = queries @ pivots[cell].T - norms[:, None] * away
    # Rows with the query's own id are no results of it, however many there are.
    least[query_ids[:, None] == ids] = -np.inf
    return np.partition(least, -k, axis=1)[:, -k]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS,
               group_queries: int = GROUP_QUERIES) -> DataFrame:
    """The ``k`` other rows of ``vectors`` with the highest inner product for each query row.

    ``vectors`` has vec_id and embedding with whole-number components; the result
    has query_id, rank (from 1), vec_id and score (long); ties go to the smaller
    vec_id.  Vectors that are null, empty or hold null or non-finite components
    take no part; only vectors of equal length are compared.  Rows that share an
    id are all kept, and none of them is another's result; copies of a query row ask
    once.  With fewer than ``k``
    candidates all are returned; an empty table gives no rows.
    """
    rows = usable(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    found = [_top_of_length(rows.where(F.size("embedding") == length), count, is_query, k, pivots, group_queries)
             for length, count in lengths]
    return reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long"))


def _top_of_length(rows: DataFrame, count: int, is_query: Column, k: int, pivots: int, group_queries: int) -> DataFrame:
    """:func:`top_scores` for ``count`` rows with vectors of the same length."""
    # Any pivots give exact results; a fixed number of rows, the first by hash, serves well.
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").toArrow()
    centres = np.unique(matrix(chosen.column("embedding")), axis=0)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, away = _cells(matrix(batch.column("embedding")), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                                 names=[*batch.schema.names, "cell", "away"])

    placed = rows.withColumn("asks", is_query).mapInArrow(
        place, "vec_id long, embedding array<double>, asks boolean, cell long, away double")

    # Summary: the k + 1 vectors nearest to each pivot, so pivots times k + 1 numbers at most.
    def nearest_to_pivot(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, away, ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.append(cell, batch.column("cell").to_numpy())
            away = np.append(away, batch.column("away").to_numpy())
            ids = np.append(ids, batch.column("vec_id").to_numpy())
            kept = best(cell, away, k + 1)
            cell, away, ids = cell[kept], away[kept], ids[kept]
        yield pa.record_batch({"cell": cell, "away": away, "vec_id": ids})

    parts = placed.select("cell", "away", "vec_id").mapInArrow(
        nearest_to_pivot, "cell long, away double, vec_id long").toArrow()
    cell, away, ids = (parts.column(name).to_numpy() for name in ("cell", "away", "vec_id"))
    kept = best(cell, away, k + 1)
    summary = cell[kept], away[kept], ids[kept]

    # Groups: queries of neighbouring cells up to a size; a larger cell is split.
    counts = {row["cell"]: row["count"] for row in placed.where("asks").groupBy("cell").count().collect()}
    first, parts_of, filled, group = [], [], 0, 0
    for number in range(len(centres)):
        asking = counts.get(number, 0)
        if filled and filled + asking > group_queries:
            group, filled = group + 1, 0
        first.append(group)
        parts_of.append(max(1, -(-asking // group_queries)))
        filled += asking
        group += parts_of[-1] - 1
    at = F.col("cell").cast("int") + 1
    own_group = (F.element_at(F.array(*map(F.lit, first)), at) + F.pmod(
        F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, parts_of)), at))).cast("long")
    queries = placed.where("asks").dropDuplicates(["vec_id", "embedding"]).withColumn("group", own_group)

    def bound(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per group: the least k-th score, the largest norm, each pivot's largest score."""
        for batch in batches:
            if batch.num_rows:
                vector, own = matrix(batch.column("embedding")), batch.column("group").to_numpy()
                asked_by = batch.column("vec_id").to_numpy(zero_copy_only=False)
                least, score = _lower_bounds(vector, asked_by, centres, *summary, k), vector @ centres.T
                norm = np.sqrt((vector ** 2).sum(axis=1))
                for group in np.unique(own):
                    rows = own == group
                    yield pa.record_batch({
                        "group": [group], "least": [least[rows].min()], "norm": [norm[rows].max()],
                        "score": pa.array([score[rows].max(axis=0)], pa.list_(pa.float64()))})

    bounds: dict[int, tuple] = {}
    for row in queries.select("vec_id", "embedding", "group").mapInArrow(
            bound, "group long, least double, norm double, score array<double>").collect():
        least, norm, score = bounds.get(row["group"], (np.inf, 0.0, -np.inf))
        bounds[row["group"]] = (min(least, row["least"]), max(norm, row["norm"]),
                                np.maximum(score, row["score"]))

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each vector for every group whose results it might be among."""
        for batch in batches:
            cell, away = batch.column("cell").to_numpy(), batch.column("away").to_numpy()
            for group, (least, norm, score) in bounds.items():
                most = score[cell] + norm * away
                wanted = np.flatnonzero(most + SLACK * (np.abs(most) + 1) >= least)
                if len(wanted):
                    yield pa.record_batch({
                        "vec_id": batch.column("vec_id").take(pa.array(wanted)),
                        "embedding": batch.column("embedding").take(pa.array(wanted)),
                        "group": np.full(len(wanted), group)})

    candidates = (placed.select("vec_id", "embedding", "cell", "away")
                  .mapInArrow(replicate, "vec_id long, embedding array<double>, group long")
                  .withColumn("asks", F.lit(False)))
    # A group's candidates are cut into blocks, and its queries meet each of them.
    blocks = max(1, -(-count // BLOCK_VECTORS))
    candidates = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)))
    asked = queries.select("vec_id", "embedding", "group", "asks").withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def solve(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        vector, ids = matrix(table.column("embedding")), table.column("vec_id").to_numpy()
        query_ids, ids, others = ids[asks], ids[~asks], vector[~asks]
        # In order of id, so that the stable sort puts smaller ids first among equal scores.
        order = np.argsort(ids, kind="stable")
        ids, others = ids[order], others[order]
        found = {"query_id": [], "vec_id": [], "score": []}
        for query, own in zip(vector[asks], query_ids):
            score = np.where(ids == own, -np.inf, others @ query)
            top = np.argsort(-score, kind="stable")[:k]
            top = top[score[top] > -np.inf]
            found["query_id"].append(np.full(len(top), own))
            found["vec_id"].append(ids[top])
            found["score"].append(score[top].astype(np.int64))
        empty = np.zeros(0, np.int64)
        return pa.table({name: np.concatenate([empty, *parts]) for name, parts in found.items()})

    found = candidates.unionByName(asked).groupBy("group", "block").applyInArrow(
        solve, "query_id long, vec_id long, score long")
    return ranked(found, F.desc("score"), k)


def best_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in steps of 1/256 per component."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.when(
            ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.floor(x * 256).cast("double"))).alias("embedding"))
    return top_scores(vectors, F.col("vec_id") % 50 == 0)
