"""Connected groups of linked items, found without gathering links in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import materialize, scratch


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node reachable) for every node with a link.

    ``links`` has two columns of the same type. Each round hangs every node's larger
    neighbours, then its smaller ones, on its least neighbour; the links then form stars
    after a number of rounds that grows with the logarithm of their number. Rounds are
    written to the shared folder, so a lost executor costs one round at most. A node with
    very many links only takes part in sums and joins that Spark can split.
    """
    spark = links.sparkSession
    folder = scratch(spark, "groups")
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node <> root").distinct()
    state, step = None, 0
    while True:
        pairs = materialize(pairs, f"{folder}/{step}")
        now = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == state or now[0] == 0:
            return pairs
        state, step = now, step + 1
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        hung = (
            both.join(least, "node")
            .filter("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        pairs = (
            hung.join(least, "node")
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x"))
            .select("x.*")
            .filter("node <> root")
            .distinct()
        )


class Labels:
    """Group numbers of the items within one task; linked items end up with equal ones."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, items: np.ndarray) -> None:
        """Put all ``items`` in one group."""
        merged = np.unique(self.of[items])
        if len(merged) > 1:
            self.of[np.isin(self.of, merged)] = merged[0]
