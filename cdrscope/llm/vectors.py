"""Vector tables for the nearest-neighbour operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, zero: bool = True) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows that can be compared.

    Leaves out null vectors, empty ones and those with null or non-finite
    components, and with ``zero=False`` vectors of zeros only.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    if not zero:
        rows = rows.where(F.exists(embedding, lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as an array with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` smallest scores of each group."""
    order = np.lexsort((scores, groups))
    first = np.searchsorted(groups[order], groups[order], side="left")
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, score: Column, k: int) -> DataFrame:
    """The ``k`` first rows per query_id of ``found`` by ``score``, then vec_id.

    ``found`` holds a few results per query from each shard, never all candidates.
    """
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
