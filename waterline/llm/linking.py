"""Connected classes of similar items from shared keys, without listing all pairs of a group.

Items that share a key may be similar.  In each round every key names one
leader, all items of the key are compared with it, and the links found merge
classes.  Only pairs of different classes are compared, so a group of n copies
costs about n comparisons a round.  A last round compares every pair that
still shares a key and lies in different classes, so no link between classes
is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, functions as F

from waterline.llm.stored import stored

STAR_ROUNDS = 4
#: Label steps after a round.  Labels only spare comparisons there, so they needn't be final.
QUICK_STEPS = 2


def components(edges: DataFrame, steps: int | None = None) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the smallest node reachable from it.

    Each step takes the smallest label around a node, then the label of that label,
    so long chains shorten by half at a time.  After ``steps`` steps, if given, equal labels mean
    connected nodes, but a component may still have several.  No edges give no rows.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    labels = stored(both.groupBy("node").agg(F.min("other").alias("around"))
                    .select("node", F.least("node", "around").alias("component")), "labels")
    for step in count(1):
        around = both.join(labels.select(F.col("node").alias("other"), "component"), "other")
        lowest = (around.select("node", "component", F.lit(None).cast("long").alias("before"))
                  .union(labels.select("node", "component", F.col("component").alias("before")))
                  .groupBy("node").agg(F.min("component").alias("label"), F.max("before").alias("before")))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        moved = stored(lowest.join(jump, "label", "left")
                       .select("node", F.least("label", "further").alias("component"), "before"), "labels")
        labels = moved.select("node", "component")
        if step == steps or moved.where("component != before").isEmpty():
            return labels


def linked_classes(members: DataFrame, details: DataFrame, compatible: Callable[[Column, Column], Column],
                   verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) of all nodes that have a link.

    ``members`` has rows (key, node), ``details`` one row (node, detail) for each node.  Nodes can only
    link if they share a key and ``compatible(detail, detail)`` holds.  ``verify`` takes pairs (a, b)
    with a < b and returns those that link.
    """
    spark = members.sparkSession
    pair_schema = "a long, b long"
    seen = links = spark.createDataFrame([], pair_schema)
    labels = spark.createDataFrame([], "node long, component long")
    left, right = (details.select(F.col("node").alias(k), F.col("detail").alias(f"detail_{k}")) for k in ("a", "b"))
    for turn in range(STAR_ROUNDS + 1):
        known = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        rank = F.xxhash64("node", F.pmod("key", F.lit(2)), F.lit(turn))
        leaders = (known.groupBy("key")
                   .agg(F.min(F.struct(rank.alias("rank"), "node", "component")).alias("leader"),
                        F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("key", "leader"))
        if turn < STAR_ROUNDS:
            pairs = (known.join(leaders, "key").where(F.col("component") != F.col("leader.component"))
                     .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
                     .distinct().join(left, "a").join(right, "b").where(compatible(F.col("detail_a"), F.col("detail_b"))))
        else:
            apart = known.join(leaders.select("key"), "key", "left_semi").join(details, "node")
            one, other = (apart.select("key", F.col("node").alias(k), F.col("component").alias(f"component_{k}"),
                                       F.col("detail").alias(f"detail_{k}")) for k in ("a", "b"))
            pairs = one.join(other, (one["key"] == other["key"]) & (F.col("a") < F.col("b"))
                             & (F.col("component_a") != F.col("component_b"))
                             & compatible(F.col("detail_a"), F.col("detail_b")))
        pairs = stored(pairs.select("a", "b").distinct().join(seen, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        found = stored(verify(pairs).select("a", "b"), "links")
        seen = seen.union(pairs)
        if not found.isEmpty():
            links = links.union(found)
            if turn < STAR_ROUNDS:
                labels = components(links, QUICK_STEPS)
    return components(links)
