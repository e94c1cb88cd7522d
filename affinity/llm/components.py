"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of 64-bit integers, in any order and direction; nulls and
    links of a node to itself are ignored. Returns ``node, root`` for every node that has
    a link, ``root`` itself included.

    Every link points from the larger node to the smaller. A round hangs the smaller
    neighbours of a node below the smallest of them, then lets every link skip one step
    towards the root, so the number of rounds grows with the logarithm of the longest
    chain. Only one count and one checksum a round reach the driver. The parents are
    written before they are joined: then Spark can split the links of a very popular node.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
        before = state
        least = stored(links.groupBy("node").agg(F.min("root").alias("least")), "parents")
        hung = links.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        hung = stored(hung.unionByName(least.toDF("node", "root")).distinct(), "links")
        above = stored(hung.groupBy("node").agg(F.min("root").alias("least")), "parents").withColumnRenamed(
            "node", "root")
        links = stored(hung.join(above, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")).distinct(), "links")
