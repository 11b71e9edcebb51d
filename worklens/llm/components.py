"""Connected components by alternating star operations (Kiveris et al., 2014).

Each pass partitions the edges by their larger endpoint, and each task contracts its partition into stars
rooted at the smallest node of each local component. Pointer jumping then replaces each edge's smaller endpoint
with that node's smallest neighbour. The number of passes is logarithmic in the component size, and a large
component is never collected on one machine. Each pass is kept in shared scratch storage until the next completes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from worklens.llm.frames import get_shuffle_partitions
from worklens.operators.lookup import lookup
from worklens.storage.scratch import RollingScratch, materialize, materialize_counting


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return (node, root) for every non-root node, given an edge list with two bigint columns.

    The root is the smallest node in the component. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    Edges are spread over all shuffle partitions, or more if a partition would exceed `links_per_task` edges.
    """
    valid_edges_df = edges_df.toDF("a", "b").where(col("a") != col("b"))
    canonical_edges_df = valid_edges_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()
    scratch, has_converged = RollingScratch(), False
    with scratch.step():
        state_df, counts = materialize_counting(canonical_edges_df, links=lit(True))
    num_edges = counts["links"]
    while num_edges and not has_converged:
        num_partitions = max(
            get_shuffle_partitions(edges_df.sparkSession),
            ceil(num_edges / links_per_task),
        )
        with scratch.step():
            state_df, num_edges, has_converged = _run_contraction_pass(
                state_df, num_partitions
            )
    return state_df


def _run_contraction_pass(
    edges_df: DataFrame, num_partitions: int
) -> tuple[DataFrame, int, bool]:
    """Run one pass and return the materialized edges, their count, and whether every node now points only to its root."""
    stars_df = materialize(
        edges_df.repartition(num_partitions, "node").mapInArrow(
            _find_local_components, "node bigint, root bigint"
        )
    )
    min_roots_df, node_counts = materialize_counting(
        stars_df.groupBy("node").agg(
            F.min("root").alias("hop"), count("*").alias("roots")
        ),
        torn=col("roots") > 1,
    )
    joined_df = lookup(
        stars_df, min_roots_df.select(col("node").alias("root"), "hop"), "root"
    )
    state_df, edge_counts = materialize_counting(
        joined_df.select(
            "node",
            coalesce("hop", "root").alias("root"),
            col("hop").isNotNull().alias("moved"),
        ),
        links=lit(True),
        moved=col("moved"),
    )
    return (
        state_df.drop("moved"),
        edge_counts["links"],
        not node_counts["torn"] and not edge_counts["moved"],
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_mask = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parent[non_root_mask]]}
    )
