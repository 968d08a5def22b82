"""Compute connected components of an edge list by repeated partition-local graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cohortml.llm.storage import Scratch

LINKS_PER_TASK = 1_000_000


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``.

    ``edges_df`` must be a materialized table with columns ``a`` and ``b``. Each task contracts a
    bounded range of edges, so high-degree nodes are split across partitions and do not cause skew.
    Nodes that appear in several partitions connect their local components, forming a smaller graph
    that is contracted recursively until it fits in one task.
    """
    n_partitions = math.ceil(edges_df.count() / LINKS_PER_TASK)
    partitioned_df = (
        edges_df.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges_df.coalesce(1)
    )
    local_df = scratch.write(
        partitioned_df.mapInArrow(
            _compute_partition_components, "node bigint, component bigint"
        )
    )
    if n_partitions <= 1:
        return local_df
    min_labels_df = scratch.write(
        local_df.groupBy("node").agg(F.min("component").alias("b"))
    )
    cross_edges_df = (
        local_df.join(min_labels_df, "node")
        .selectExpr("component AS a", "b")
        .filter("a != b")
    )
    merged_df = connected_components(scratch.write(cross_edges_df.distinct()), scratch)
    relabeled_df = min_labels_df.join(
        merged_df.withColumnRenamed("node", "b"), "b", "left"
    )
    return scratch.write(
        relabeled_df.select("node", coalesce("component", "b").alias("component"))
    )


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, (left, right) = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return nodes, nodes[root]


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        components = local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch(list(components), ["node", "component"])
