"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). No step
increases the edge count, and a path of n nodes converges in about log n steps rather than n. Nodes
with nearby IDs, such as consecutive uploads, are first merged within each task, which eliminates
most iterations.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    when,
)

from chunkyard.operators.joins import lookup_join
from chunkyard.scratch import checkpointed

EDGES_PER_TASK = 1_000_000

_EDGE_BYTES = 48


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum node.

    Root nodes do not get a row of their own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = _contract_local_edges(edges.filter("high != low").distinct())
    while True:
        edges = checkpointed(edges)
        edge_count, unconverged_count = _measure_convergence(edges)
        if not unconverged_count:
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        size_bytes = edge_count * _EDGE_BYTES
        edges = _small_star(_large_star(edges, size_bytes), size_bytes)


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract blocks of about ``EDGES_PER_TASK`` sorted edges into stars, keeping connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in chain(batches, [None]):
            buffer += [] if batch is None else [batch]
            if buffer and (batch is None or sum(map(len, buffer)) >= EDGES_PER_TASK):
                block, buffer = pa.concat_batches(buffer), []
                nodes, endpoints = np.unique(
                    np.concatenate(block.columns), return_inverse=True
                )
                endpoints = endpoints.reshape(2, -1)
                root = np.arange(len(nodes))
                while (root[endpoints[0]] != root[endpoints[1]]).any():
                    np.minimum.at(
                        root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                    )
                    while (root[root] != root).any():
                        root = root[root]
                is_leaf = nodes[root] != nodes
                yield pa.record_batch(
                    [nodes[is_leaf], nodes[root][is_leaf]], schema=block.schema
                )

    edges = checkpointed(edges.orderBy("high", "low"))
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    return edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema)


def _measure_convergence(edges: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of nodes that are not yet a star's root or leaf."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == "high").alias("downward"), count("*").alias("degree")
    )
    return degrees.agg(
        F.sum("downward"), count_if(expr("downward > 0 AND degree > 1"))
    ).first()


def _with_min_neighbour(edges: DataFrame, end: str, size_bytes: int) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(end)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, end, table_bytes=size_bytes)


def _large_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = _with_min_neighbour(edges, "low", size_bytes)
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, size_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = _with_min_neighbour(edges, "high", size_bytes)
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()
