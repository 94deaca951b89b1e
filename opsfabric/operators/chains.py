"""Following links between rows: order pages by their next-links.

Pages form chains through ``next`` pointers.  Walking a chain one link per
step would take as many Spark jobs as the chain is long, so the walk uses
pointer jumping: every row keeps an ancestor and its distance, and each
round replaces the ancestor by the ancestor's ancestor.  After r rounds a
row sees 2^r links back, so a chain of length L needs about log2(L) rounds,
each one join.  Rows that have reached their chain's start are set aside:
they are looked up, but neither joined nor written again.  What a round
changes is checkpointed to the shared checkpoint folder, which cuts the
growing lineage and survives lost executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from opsfabric.session import checkpoint_root


def _saved(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, computing it once (kept in memory for the write)."""
    df = df.persist()
    saved = df.checkpoint()
    df.unpersist()
    return saved


def order_chains(nodes: DataFrame, group: str, node: str, next_node: str) -> DataFrame:
    """For each node: the chain start reached by following links backwards, and its hop.

    ``nodes`` holds one row per (group, node) with the node its ``next_node``
    link names (null at a chain's end).  Links only count within a group and
    to nodes that exist.  If several nodes link to one node, the smallest is
    its predecessor.  Nodes on a cycle without a start get null start and hop.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    base = nodes.select(group, node, next_node)
    targets = base.select(group, F.col(node).alias("_to"))
    links = (base.where(F.col(next_node).isNotNull())
             .select(group, F.col(node).alias("_from"), F.col(next_node).alias("_to"))
             .join(targets, [group, "_to"], "left_semi")
             .groupBy(group, "_to").agg(F.min("_from").alias("_pred")))
    state = (base.select(group, node)
             .join(links.withColumnRenamed("_to", node), [group, node], "left")
             .select(group, node,
                     F.coalesce("_pred", F.col(node)).alias("_anc"),
                     F.when(F.col("_pred").isNull(), 0).otherwise(1).alias("_dist"),
                     F.col("_pred").isNull().alias("_done")))
    state = _saved(state)

    longest = state.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    rounds = math.ceil(math.log2(longest)) + 1 if longest > 1 else 0
    finished, walking = state.where("_done"), state.where("NOT _done")
    # Every union adds up partitions; they are brought back to as many as the first state has.
    width = max(1, state.rdd.getNumPartitions())
    for _ in range(rounds):
        if walking.isEmpty():
            break
        parent = finished.union(walking).coalesce(width).select(group, F.col(node).alias("_anc"), F.col("_anc").alias("_panc"),
                              F.col("_dist").alias("_pdist"), F.col("_done").alias("_pdone"))
        stepped = _saved(walking.join(parent, [group, "_anc"]).select(
            group, node, F.col("_panc").alias("_anc"), (F.col("_dist") + F.col("_pdist")).alias("_dist"),
            F.col("_pdone").alias("_done")).coalesce(width))
        finished, walking = finished.union(stepped.where("_done")).coalesce(width), stepped.where("NOT _done")
    return finished.union(walking).select(group, node,
                        F.when(F.col("_done"), F.col("_anc")).alias("chain_start"),
                        F.when(F.col("_done"), F.col("_dist")).cast("int").alias("hop"))
