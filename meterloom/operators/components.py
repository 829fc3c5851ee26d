"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and in practice long paths converge in a logarithmic number of iterations. Before each iteration,
every task also runs union-find on its own partition, which reduces the iteration count without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.relational import join_lookup
from meterloom.sources.scratch import materialize

_NODES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, nodes_per_task: int = _NODES_PER_TASK
) -> DataFrame:
    """Map each node to the minimum node of its component, given ``(high, low)`` edges with ``low < high``.

    Returns one ``(high, low)`` row per connected node, excluding the component minimums themselves. Each task
    holds about ``nodes_per_task`` nodes in memory at a time; this setting does not affect the result.
    """
    edges = materialize(edges.distinct(), "edges")
    # Larger partitions let more edges merge locally, so fewer iterations are needed.
    n_partitions = edges.count() // nodes_per_task + 1
    while True:
        edges = materialize(
            _collapse_within_partitions(edges.coalesce(n_partitions), nodes_per_task),
            "edges",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()


def _collapse_within_partitions(edges: DataFrame, nodes_per_task: int) -> DataFrame:
    """Link each node to the minimum node of its local component, processing each partition in chunks."""

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), nodes_per_task):
                buffer.append(batch.slice(start, nodes_per_task))
                if sum(map(len, buffer)) >= nodes_per_task:
                    yield _union_find(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _union_find(pa.concat_batches(buffer))

    return edges.select("high", "low").mapInArrow(
        collapse_partition, edges.select("high", "low").schema
    )


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorized union-find with path compression and return an edge from each non-root node to its root."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(parent[non_roots])], schema=edges.schema
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, "left", on="low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    joined = join_lookup(edges, _lowest_neighbours(edges), on="high")
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("lowest").alias("low"))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node in the ``high`` column has exactly one incident edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("points") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
