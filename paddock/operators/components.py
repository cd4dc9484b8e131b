"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has two columns of one type; their order and repeats don't
    matter. Returns ``node`` and ``root``; nodes without links are absent.

    Each round replaces links by links to smaller nodes: first every node sends
    its larger neighbours to the smallest node it knows, then its smaller ones.
    The rounds end when each component is a star around its smallest node,
    after a number of rounds that grows with the logarithm of the longest path.
    Nodes meet only minima and single links, never a whole neighbourhood.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    seen = None
    while True:
        links = materialize(links, "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == seen or state[0] == 0:
            return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct()
