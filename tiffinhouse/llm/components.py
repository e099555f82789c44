"""Distributed connected components by repeated graph contraction, for graphs too large for a single task.

Each task runs union-find on its edges in bounded batches and emits every node's local root. When a node has several
roots, they are linked in a smaller graph, which is solved recursively. No step collects an entire component or all
edges of a single node.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
    xxhash64,
)

from tiffinhouse.operators.joins import salted_join
from tiffinhouse.sources.scratch import materialize

EDGES_PER_TASK = 250_000
STAR_SCHEMA = "node long, root long"


def find_local_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Map each node in the given edges to its root, the smallest node reachable through those edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})


def merge_components(
    local_roots_df: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node), given ``find_local_components`` of all edges."""
    nodes_df = materialize(
        local_roots_df.groupBy("node").agg(
            F.min("root").alias("parent"), collect_set("root").alias("roots")
        )
    )
    root_edges_df = (
        nodes_df.select(explode("roots").alias("root"), "parent")
        .filter("root != parent")
        .distinct()
    )
    n_edges = root_edges_df.count()
    if not n_edges:
        return nodes_df.select("node", col("parent").alias("component"))
    contracted_df = merge_components(
        _contract_edges(root_edges_df, n_edges, edges_per_task, level),
        edges_per_task,
        level + 1,
    )
    joined_df = salted_join(
        nodes_df.drop("roots"),
        contracted_df.withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return materialize(
        joined_df.select("node", coalesce("component", "parent").alias("component"))
    )


def _contract_edges(
    root_edges_df: DataFrame, n_edges: int, edges_per_task: int, level: int
) -> DataFrame:
    """Partition the edges so that those of a node are mostly co-located, then compute local components.

    Each edge is keyed by the endpoint with the greater hash. The hash changes at each level, so even a long chain shrinks
    by a constant factor. Range partitioning on both endpoints lets a high-degree node's edges span several tasks.
    """
    root_has_greater_hash = xxhash64("root", lit(level)) > xxhash64(
        "parent", lit(level)
    )
    edges_df = root_edges_df.select(
        when(root_has_greater_hash, col("root"))
        .otherwise(col("parent"))
        .alias("owner"),
        when(root_has_greater_hash, col("parent"))
        .otherwise(col("root"))
        .alias("other"),
    )
    n_partitions = math.ceil(n_edges / edges_per_task)
    partitioned_df = (
        edges_df.repartitionByRange(n_partitions, "owner", "other")
        if n_partitions > 1
        else edges_df.repartition(1)
    )

    def find_roots(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return find_local_components(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > 2 * edges_per_task:
                yield find_roots(buffer)
                buffer = []
        if buffer:
            yield find_roots(buffer)

    # Sort for determinism: a retried task splits its edges into the same batches and so emits the same roots.
    return partitioned_df.sortWithinPartitions("owner", "other").mapInArrow(
        contract_partition, STAR_SCHEMA
    )
