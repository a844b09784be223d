"""Readmission episodes: connected components of the readmission pairs.

Stays are nodes and each (stay, readmission) pair is an undirected edge.
Components are found by iterated minimum-label propagation with pointer
jumping: every node takes the smallest label among itself and its
neighbours, then the label of that label.  Each round is a pair of joins and
an aggregation; labels only decrease and stay inside their component, so the
loop ends when a round changes nothing, after a number of rounds that grows
with the logarithm of a component's diameter rather than its size.  Rounds
are checkpointed to the shared folder, so lineage stays short and a lost
executor costs at most one round.  A component that holds a large share of
all stays concentrates on one label; adaptive skew-join splitting spreads
the joins on that label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(``node``, ``component``): the smallest node id of each node's component.

    ``edges`` holds node ids (integers) in ``src`` and ``dst``; direction is
    ignored.  Only nodes with at least one edge appear.
    """
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("l")) \
        .select(F.col("a").alias("node"), "l").checkpoint()
    while True:
        nbr = both.join(labels.select(F.col("node").alias("b"), F.col("l").alias("nl")), "b") \
            .groupBy("a").agg(F.min("nl").alias("nl"))
        step = labels.join(nbr.withColumnRenamed("a", "node"), "node", "left") \
            .select("node", "l", F.least("l", F.coalesce("nl", "l")).alias("l1"))
        jump = step.select(F.col("node").alias("_j"), F.col("l1").alias("l2"))
        step = step.join(jump, step["l1"] == jump["_j"], "left") \
            .select("node", "l", F.least("l1", F.coalesce("l2", "l1")).alias("l_new"))
        step = step.checkpoint()
        changed = step.where(F.col("l_new") != F.col("l")).limit(1).count()
        labels = step.select("node", F.col("l_new").alias("l"))
        if changed == 0:
            return labels.select("node", F.col("l").alias("component"))


def readmission_episodes(pairs: DataFrame) -> DataFrame:
    """(``key_nrd``, ``episode_key``, ``episode_stays``) for stays with a pair."""
    comp = connected_components(pairs, "key_nrd", "readmit_key_nrd")
    sizes = comp.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("episode_stays"))
    out = comp.join(sizes, comp["component"] == sizes["_c"])
    return out.select(F.col("node").alias("key_nrd"), F.col("component").alias("episode_key"),
                      "episode_stays")
