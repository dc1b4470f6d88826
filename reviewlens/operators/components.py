"""Groups of things that links tie together, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows ``id, root`` for every end of the links ``a, b``: the smallest id that links reach.

    Each round hangs the larger neighbours of a node below its smallest one, then the smaller
    ones.  Trees flatten to stars in a logarithmic number of rounds; ``store`` writes every round to
    shared storage, so neither plans nor lost executors add up.
    """
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:  # only stars are left as they are
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both_ways.groupBy(F.col("a").alias("b")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        edges = store(edges.join(least, "b").select("a", F.col("m").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = store(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
                      .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
