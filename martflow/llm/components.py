"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.keyed import in_few_tasks


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node that links ``a``-``b`` lead to.

    Every round first hangs the higher neighbours of a node below its lowest neighbour
    and then does so with the lower ones, until each node hangs below the lowest of its
    component. The links stay a distributed table; just a count and a checksum reach the
    driver. The number of rounds grows with the logarithm of the longest path. Few links are
    handled in few tasks, as every round has several shuffles. Nodes without links are not in
    the result.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                        F.least("a", "b").alias("low")).distinct().checkpoint()
    seen = None
    while (state := down.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen, count = state, 2 * state[0]
        down = in_few_tasks(down, count)
        both = down.unionByName(down.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = in_few_tasks(both.groupBy("high").agg(F.min("low").alias("root")).select(
            F.col("high").alias("node"), F.least("high", "root").alias("root")), count)
        above = in_few_tasks(both.join(lowest, both["high"] == lowest["node"]).where("low > high").select(
            F.col("low").alias("high"), F.col("root").alias("low")).distinct(), count)
        root = in_few_tasks(above.groupBy("high").agg(F.min("low").alias("root")).select(
            F.col("high").alias("node"), "root"), count)
        below = above.join(root, above["high"] == root["node"]).select(F.explode(F.array(
            F.struct(F.col("high"), F.col("root").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("link"))
        down = in_few_tasks(below.select("link.*").where("high != low").distinct(), count).checkpoint()
    return down.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        in_few_tasks(down.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct(), seen[0]))
