"""Compute roots, depths and subtree sums from parent links, which may be dangling or cyclic.

Both operators use pointer doubling (Wyllie, 1979): each iteration doubles the distance a link spans, so
the iteration count is logarithmic in the depth and the transitive closure is never built.
Each iteration is written to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from worklens.operators.frames import union_all
from worklens.operators.lookup import lookup
from worklens.storage.scratch import materialize, materialize_counting


@dataclass(frozen=True)
class Forest:
    """A resolved forest. `rooted` holds (node, root, depth) for every node that reaches a root.

    `jumps[k]` holds (node, ancestor) for every node with an ancestor exactly 2**k levels above it.
    """

    rooted: DataFrame
    jumps: Sequence[DataFrame]


def build_forest(edges: DataFrame) -> Forest:
    """Build a forest from (node, parent) rows with unique nodes. A root has a null or unknown parent."""
    known_parents = edges.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    is_root = col("has_parent").isNull()
    state = lookup(edges, known_parents, "parent").select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("long").alias("depth"),
        is_root.alias("done"),
    )
    resolved, jumps = [], []
    while True:
        state, counts = materialize_counting(
            state, done=col("done"), climbing=~col("done")
        )
        resolved.append(state.where("done"))
        # If no node reached a root in this iteration, the remaining nodes are in a cycle or descend from one.
        if not counts["done"] or not counts["climbing"]:
            break
        unresolved = state.where(~col("done"))
        jumps.append(unresolved.select("node", "ancestor"))
        ancestors = union_all([*resolved, unresolved]).toDF(
            "ancestor", "next_ancestor", "more_depth", "next_done"
        )
        state = lookup(unresolved, ancestors, "ancestor", "inner").select(
            "node",
            col("next_ancestor").alias("ancestor"),
            (col("depth") + col("more_depth")).alias("depth"),
            col("next_done").alias("done"),
        )
    return Forest(
        union_all(resolved).select("node", col("ancestor").alias("root"), "depth"),
        jumps,
    )


def sum_subtrees(forest: Forest, metrics: DataFrame) -> DataFrame:
    """Sum every column of `metrics` (one row per node) over each rooted node's subtree.

    The result has the subtree's `height`, the sums, and the node's own metrics in the struct `own`.
    A descendant's distance is a sum of distinct powers of two, so propagating the sums once through
    each jump table adds every value to every ancestor exactly once. The longest jumps are applied
    first because few nodes have them.
    """
    metric_cols = [name for name in metrics.columns if name != "node"]
    aggregates = [
        F.max("height").alias("height"),
        *[F.sum(name).alias(name) for name in metric_cols],
    ]
    base = materialize(
        metrics.join(forest.rooted, "node", "left_semi").withColumn(
            "height", lit(0).cast("long")
        )
    )
    descendant_sums: list[DataFrame] = []
    for exponent, jump_table in reversed(list(enumerate(forest.jumps))):
        propagated = (
            union_all([base, *descendant_sums])
            .join(jump_table, "node")
            .select(
                col("ancestor").alias("node"),
                (col("height") + 2**exponent).alias("height"),
                *metric_cols,
            )
        )
        merged = (
            union_all([propagated, *descendant_sums]).groupBy("node").agg(*aggregates)
        )
        descendant_sums = [materialize(merged) if exponent else merged]
    own_metrics = base.withColumn("own", struct(*metric_cols))
    return (
        union_all([own_metrics, *descendant_sums])
        .groupBy("node")
        .agg(*aggregates, F.max("own").alias("own"))
    )
