"""Connected components of a graph given as a table of edges.

Two steps alternate until neither moves an edge. *Large star* links every
larger neighbour of a node to the node's smallest neighbour, and *small star*
does the same for the smaller ones. Each pair of steps shortens long chains by
a factor, so the number of rounds grows with the logarithm of their length,
and there is no limit on it. Every round is checkpointed.

Rounds never add edges, so the first count tells how many tasks they need. With
one task per shuffle partition, a small graph would leave mostly empty files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.session import checkpoint_root

#: Edges that one task takes, once there are more tasks than cores.
TASK_EDGES = 100_000


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with its smallest neighbour among the smaller ones, as ``least``."""
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """For each node on an edge, ``node`` and ``component``, the smallest node it can reach.

    Edges have no direction; repeated edges, loops and nulls are harmless.
    Nodes that only have loops are left out.
    """
    checkpoint_root(edges.sparkSession)
    # An edge runs from its larger node ``u`` to its smaller node ``v``.
    edges = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).checkpoint())
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // TASK_EDGES)
    edges, unsettled = edges.coalesce(tasks), True
    while unsettled:
        large = (edges.join(_smallest(edges), F.col("v") == F.col("node"), "left")
                 .select("u", F.coalesce("least", "v").alias("v"), F.col("least").isNotNull().alias("moved")).coalesce(tasks))
        small = (large.join(_smallest(large), F.col("u") == F.col("node"))
                 .withColumn("moved", F.col("moved") | (F.col("v") != F.col("least")))
                 .select("moved", F.col("least").alias("v"), F.explode(F.array("u", "v")).alias("u")).coalesce(tasks))
        edges = small.where("u != v").groupBy("u", "v").agg(F.max("moved").alias("moved")).coalesce(tasks).checkpoint()
        unsettled = not edges.where("moved").isEmpty()
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct().coalesce(tasks))
