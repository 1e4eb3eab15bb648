"""Connected components by randomized contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each pass splits the edges into partitions of bounded size, assigns every node a random rank, maps it to
the lowest-ranked node it is connected to within any partition, and relabels the edges. The graph shrinks by
a constant factor per pass regardless of topology, so a chain of n edges takes O(log n) passes, and no
task ever needs all edges of a high-degree node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from lotledger.operators.relational import join_on
from lotledger.workspace import materialize_as_table, release

EDGES_PER_TASK = 500_000


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node in its component, within a single task."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("a", "b") for batch in buffered]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    positions = np.empty(len(endpoints.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    ranks = pa.concat_arrays(
        [batch[side] for side in ("rank_a", "rank_b") for batch in buffered]
    ).take(positions)
    rank_order = pc.sort_indices(ranks).to_numpy()

    root = rank_order[
        find_local_components(
            len(rank_order), *np.split(np.argsort(rank_order)[codes], 2)
        )
    ]
    nodes = endpoints.dictionary
    yield pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "component": nodes.take(root),
            "rank": ranks.take(root),
        }
    )


def _compute_local_roots(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each `node` to its lowest-ranked connected node per partition. Without a seed, rank nodes by value."""
    ranks = {
        f"rank_{side}": col(side) if seed is None else xxhash64(lit(seed), side)
        for side in "ab"
    }
    ranked = edges.withColumns(ranks)
    types = dict(ranked.dtypes)
    return ranked.mapInArrow(
        _label_partition_components,
        f"node {types['a']}, component {types['a']}, rank {types['rank_a']}",
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. Edge columns `a` and `b` must be non-null."""
    edges = materialize_as_table(edges.select("a", "b"))
    passes: list[DataFrame] = []
    while (num_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
        roots = _compute_local_roots(edges.repartition(num_partitions), len(passes))
        passes.append(
            materialize_as_table(
                roots.groupBy("node").agg(
                    min_by("component", "rank").alias("component")
                )
            )
        )
        relabeled = previous_edges = edges
        for side in "ab":
            relabeled = join_on(relabeled, passes[-1].toDF(side, f"new_{side}"), [side])
        remaining_edges = relabeled.filter(col("new_a") != col("new_b"))
        endpoints = least("new_a", "new_b").alias("a"), greatest(
            "new_a", "new_b"
        ).alias("b")
        edges = materialize_as_table(remaining_edges.select(*endpoints).distinct())
        release(previous_edges)

    labels = materialize_as_table(
        _compute_local_roots(edges.coalesce(1), None).drop("rank")
    )
    release(edges)
    if not passes:
        return labels
    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    for mapping in reversed(passes):
        resolved = join_on(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    labels = materialize_as_table(labels)
    release(*passes)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_on(labels, min_nodes, ["component"]).select(
        "node", col("smallest").alias("component")
    )
