"""Connected components of links between long ids, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest reachable id) for every id in ``links`` (a, b) that is not it.

    Each step hangs the neighbours of a node on the smallest of them, first the
    larger ones and then the smaller ones, until all hang on their component's
    smallest id; the number of steps grows with the logarithm of the longest
    chain.  Only counts and sums reach the Spark driver.  Each step is stored in
    the checkpoint folder, so that a lost executor repeats one step.
    """
    checkpoint_root(links.sparkSession)
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, links = None, links.checkpoint()
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        links = both.join(least, "a").filter("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(least).distinct().checkpoint()
