"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oleaje.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``. The result has ``node`` and
    ``component``; nodes without a link do not appear. Alternates two steps
    until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours likewise, which turns each
    component into a star in a number of rounds that grows with the logarithm
    of its size. Neighbours are never gathered in lists: each step is a grouped
    minimum joined back. A node with very many links makes one side of that join
    uneven, which adaptive query execution (on by default) splits over several tasks.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a <> b").distinct())
    links, state = _kept(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        links = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").filter("a <> b").distinct())
        before = state
        links, state = _kept(links)
        if state == before:
            break
    centres = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(centres.select("node", F.col("node").alias("component"))))


def _kept(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links checkpointed, with their number and an order-free digest."""
    links = cut_lineage(links)
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return links, tuple(links.agg(F.count("*"), digest).first())
