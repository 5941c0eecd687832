"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that can be reached from each node of ``edges`` (a, b).

    Returns node and root for every node that has an edge to another one; roots
    themselves are left out.  Alternates two steps until nothing changes: all
    larger neighbours of a node are tied to its smallest neighbour, then all
    smaller ones are.  Smallest neighbours are aggregated before a join brings
    them back, so a node with very many edges is never gathered in one task, and
    the number of rounds grows with the logarithm of the longest path.
    """
    pairs = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = pairs.union(pairs.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.where("root > node").join(smallest, "node")
                  .select(F.col("root").alias("node"), F.least("node", "low").alias("root")))
        pairs = larger.where("node <> root").distinct()
        smallest = pairs.groupBy("node").agg(F.min("root").alias("low"))
        tied = pairs.join(smallest, "node")
        pairs = (tied.select("node", F.col("low").alias("root"))
                 .union(tied.select(F.col("root").alias("node"), F.col("low").alias("root")))
                 .where("node <> root").distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 32))).first()
        if state == seen:
            return pairs
        seen = state
