"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.columns import materialized


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    low = _lowest(both).select("node", F.least("node", "low").alias("low"))
    return (both.join(low, "node").where("to > node")
            .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_lowest(edges), "node")
    pairs = F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))
    return joined.select(F.inline(pairs)).where("node != to").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every linked node the smallest node it can reach.

    ``links`` has two bigint columns, ``a`` and ``b``; order, repeats and
    self-links do not matter.  Returns ``node`` and ``component`` for every node
    that has a link to another one, the component's smallest node included;
    without such links the result is empty.

    Neighbourhoods are only ever reduced to their minimum, partially before each
    shuffle, so a node with very many links is no hot spot.  Each round is
    checkpointed; the number of rounds grows with the logarithm of the graph's
    size.
    """
    edges = materialized(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                         .where("node != to").distinct())
    summary = F.struct(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)")))
    before = edges.select(summary).first()[0]
    while before[0]:
        edges = materialized(_small_star(_large_star(edges)))
        after = edges.select(summary).first()[0]
        if after == before:
            break
        before = after
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
