"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import stored


def _nearest_smallest(links: DataFrame) -> DataFrame:
    """Of each node ``a``, the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, so that the join deals out both sides anew and can split a node
    # with very many links between tasks.
    least = stored(_nearest_smallest(both), "least-neighbours")
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = _nearest_smallest(down)
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type, in either direction;
    links of a node to itself or with a null are ignored. Returns ``node``
    and ``root`` for each node except the roots. Links are rewired into
    stars round by round, each round checkpointed, until nothing changes;
    the number of rounds grows with the logarithm of the longest path.
    """
    first, second = links.columns
    links = (links.select(F.col(first).alias("a"), F.col(second).alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _small_star(_large_star(links)).checkpoint()
