"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.hot_keys import join_hot


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``, its smallest node.

    ``links`` has two non-null columns ``a`` and ``b`` of one orderable type, in any direction
    and with any repeats; a node without links has no row. Each pass hangs the larger
    neighbours of a node onto its smallest one, then does the same for the smaller ones
    (large-star and small-star), until every node points straight at its root. The number of
    passes grows with the logarithm of the longest path. Every pass is checkpointed. The smallest
    neighbour is found by partial minima before the shuffle, and then joined to a hub's links in place.
    """
    larger = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = links.where("a <> b").select(*larger).distinct().checkpoint()
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        total = 2 * edges.count()
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("top"), F.count("*").alias("n")).checkpoint()
        hung = join_hot(both.where("root > node"), smallest, "node", total).select(F.col("root").alias("node"), F.col("top").alias("root"))
        hung = hung.unionAll(smallest.where("top < node").select("node", F.col("top").alias("root"))).distinct().checkpoint()

        lowest = hung.groupBy("node").agg(F.min("root").alias("top"), F.count("*").alias("n")).checkpoint()
        moved = join_hot(hung, lowest, "node", total).where("root > top").select(F.col("root").alias("node"), F.col("top").alias("root"))
        following = moved.unionAll(lowest.select("node", F.col("top").alias("root"))).distinct().checkpoint()

        # Finished when each node has one root and no root hangs below another.
        nodes = following.select("node")
        repeated = following.groupBy("node").count().where("count > 1").select("node")
        if nodes.join(following.select(F.col("root").alias("node")), "node", "left_semi").unionAll(repeated).isEmpty():
            return following
        edges = following
