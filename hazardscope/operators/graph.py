"""Connected components of a membership graph, by iterative label propagation.

Nodes are linked through groups: two nodes are connected when they share a
group, directly or through a chain.  Each round every group takes the smallest
label of its members and every node the smallest label of its groups; then
every node also takes the label of its label (pointer jumping), which halves
long chains each round, so the number of rounds grows with the logarithm of
the longest chain rather than its length.  Labels start as node ids and are
always ids of the same component, so a component ends up labelled with its
smallest id.  Every round is three joins and two partially aggregated
group-bys; the labels are checkpointed each round so lineage stays short and
a lost executor only repeats the current round.  Both sides of the joins grow
with the graph, and labels compress so well that they look small enough to
broadcast when they are not, so the joins always shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardscope.session import checkpoint_root

MAX_ROUNDS = 200


def connected_components(spark: SparkSession, nodes: DataFrame, members: DataFrame,
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, cluster_id) for every node id; ``members`` holds (id, run) pairs."""
    checkpoint_root(spark)
    links = members.select("id", "run").distinct().checkpoint()
    # Only linked nodes take part in the rounds; every other node is its own cluster.
    labels = links.select("id").distinct().withColumn("cluster_id", F.col("id")).checkpoint()
    alone = (nodes.select("id").distinct().join(links.select("id").hint("merge"), "id", "left_anti")
             .withColumn("cluster_id", F.col("id")))
    for _ in range(max_rounds):
        run_label = links.join(labels.hint("merge"), "id").groupBy("run").agg(F.min("cluster_id").alias("_rl"))
        node_label = links.join(run_label.hint("merge"), "run").groupBy("id").agg(F.min("_rl").alias("_nl"))
        stepped = (labels.join(node_label.hint("merge"), "id", "left")
                   .select("id", F.least("cluster_id", F.coalesce("_nl", "cluster_id")).alias("cluster_id"),
                           F.col("cluster_id").alias("_old")))
        hop = stepped.select(F.col("id").alias("_hid"), F.col("cluster_id").alias("_hop"))
        updated = (stepped.join(hop.hint("merge"), stepped["cluster_id"] == hop["_hid"], "left")
                   .select("id", F.least("cluster_id", F.coalesce("_hop", "cluster_id")).alias("cluster_id"), "_old")
                   .checkpoint())
        labels = updated.select("id", "cluster_id")
        if updated.where(F.col("cluster_id") != F.col("_old")).isEmpty():
            return labels.unionByName(alone)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
