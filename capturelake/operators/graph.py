"""Connected components of an edge list, as alternating star joins.

Each round first points every node's larger neighbours at the smallest node it can see (itself
included), then points every node's smaller neighbours, and the node, at the smallest of them. The
edge list turns into stars around the smallest node of each component in a number of rounds that
grows with the logarithm of the longest chain; rounds end only when an edge list no longer changes.
Minima are taken with map-side partial aggregates and come back by a join, so a node with very many
neighbours is never gathered in one task. Each round's edges are written to the session's
checkpoint folder: lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
    return both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    return (links.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(least.select("hi", F.col("m").alias("lo"))))


def _state(links: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes: equal for equal edge lists."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node of its component) for every node of ``edges``.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction, repeats and loops
    do not matter, and edges with a null end are ignored. No edges give no rows.
    """
    checkpoint_root(spark)
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = known.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct().checkpoint()
    links = pairs.where("hi <> lo")
    state = _state(links)
    while True:
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    nodes = pairs.select(F.col("hi").alias("node")).unionByName(pairs.select(F.col("lo").alias("node"))).distinct()
    return nodes.join(links.withColumnRenamed("hi", "node"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component"))
