"""Connected components by iterative graph contraction.

Each task runs union-find on a bounded partition of the edges. A node that appears in several
partitions takes the local root with the lowest priority value, and conflicting roots form a smaller
graph for the next iteration. With a new random ordering per iteration, the node count is expected
to shrink by a constant factor (Bögeholz, Brand and Todor, 2020), regardless of graph diameter.
Each node has at most one row per task, so high-degree nodes do not cause key skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, row_number

from fillrate.llm.batches import splitmix64
from fillrate.llm.frames import with_group_leader
from fillrate.toolkit.joins import lookup_join
from fillrate.toolkit.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's ``doc_id`` and ``component_id``, the smallest id in its component.

    ``edges`` must have two non-null id columns and is treated as undirected. Self-loops and
    duplicate edges are allowed.
    """
    return _contract_graph(edges, edges_per_task, depth=0).toDF(
        "doc_id", "component_id"
    )


def _contract_graph(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    """Label each ``doc_id`` with a representative of its component (the smallest id at depth 0)."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            yield _find_local_roots(np.hstack(endpoints), depth)

    edges = materialize(
        edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    num_partitions = max(-(-edges.count() // edges_per_task), 1)
    local_roots = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "doc_id long, root long, priority long"
    )
    by_priority = Window.partitionBy("doc_id").orderBy("priority")
    window_cols = {
        "label": first("root").over(by_priority),
        "rank": row_number().over(by_priority),
    }
    ranked_roots = materialize(local_roots.withColumns(window_cols).drop("priority"))
    labels = ranked_roots.where("rank = 1").select("doc_id", "label")
    if ranked_roots.where("root != label").isEmpty():
        return labels

    label_pairs = lookup_join(
        ranked_roots.select("root", "label").distinct(),
        labels.toDF("root", "other"),
        "root",
    )
    contracted_edges = (
        label_pairs.where("label != other").select("label", "other").distinct()
    )
    label_mapping = _contract_graph(contracted_edges, edges_per_task, depth + 1).toDF(
        "label", "merged"
    )
    labels = lookup_join(labels, label_mapping, "label").selectExpr(
        "doc_id", "nvl(merged, label) AS label"
    )
    if depth > 0:
        return materialize(labels)
    return materialize(with_group_leader(labels, ["label"]).select("doc_id", "leader"))


def _find_local_roots(endpoints: np.ndarray, depth: int) -> pa.RecordBatch:
    """Map each node to the node with the lowest priority value reachable via the given edges."""
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    priorities = (
        splitmix64(splitmix64(nodes) + np.uint64(depth)).view(np.int64)
        if depth
        else nodes
    )
    order = np.argsort(priorities)
    endpoints = np.argsort(order)[endpoints]
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    roots = order[parents]
    return pa.record_batch(
        {"doc_id": nodes[order], "root": nodes[roots], "priority": priorities[roots]}
    )
