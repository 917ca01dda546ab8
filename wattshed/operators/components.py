"""Connected components, both distributed for large graphs and in memory within a single task."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from wattshed.operators.columns import explode_variants
from wattshed.operators.joins import broadcast_if_small
from wattshed.sources.folders import checkpoint

# Pickle by value so that executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges_df: DataFrame, max_edges_in_task: int = 0) -> DataFrame:
    """Return the `component` of every `node` with an edge (`node`, `neighbour`) to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    lowest-hashing ID among itself and its neighbours, and nodes with the same label are merged.
    Each iteration shrinks the graph by a constant factor on average, so even long chains take only
    O(log n) iterations. A component's ID is the ID of one of its nodes.

    If node IDs are longs, the last iterations can be skipped: a single task resolves the remaining
    graph once it has shrunk to `max_edges_in_task` edges.
    """
    node = col("node")
    neighbour = col("neighbour")
    directions = [
        {"node": node, "neighbour": neighbour},
        {"node": neighbour, "neighbour": node},
    ]
    edges_df = checkpoint(
        edges_df.filter(node != neighbour)
        .select(explode_variants(directions))
        .distinct()
    )
    label_history = []
    while (n_edges := edges_df.count()) > 2 * max_edges_in_task:
        labels_df = checkpoint(
            _label_by_min_neighbour(edges_df, seed=len(label_history))
        )
        label_history.append(labels_df)
        edges_df = checkpoint(
            _contract_edges(edges_df, broadcast_if_small(labels_df, n_edges))
        )

    components_df = edges_df.select("node", node.alias("component")).limit(0)
    if n_edges:
        remaining_df = edges_df.filter(node < neighbour).coalesce(1)
        components_df = remaining_df.mapInArrow(
            _resolve_components_locally, "node long, component long"
        )
    # Compose the label mappings in reverse order to keep all but the final joins small.
    for labels_df in reversed(label_history):
        final_labels_df = components_df.toDF("component", "final")
        components_df = labels_df.join(final_labels_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components_df


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.concatenate(pa.Table.from_batches(list(batches)).columns)
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _label_by_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_key(col_name: str) -> Column:
        return struct(xxhash64(lit(seed), col_name), col(col_name).alias("name"))

    min_key = F.min(least(hash_key("node"), hash_key("neighbour")))
    return edges_df.groupBy("node").agg(min_key["name"].alias("component"))


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(labels_df, "node")
        .join(labels_df.toDF("neighbour", "other"), "neighbour")
        .select(col("component").alias("node"), col("other").alias("neighbour"))
        .filter(col("node") != col("neighbour"))
        .distinct()
    )


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's component, using vectorised union-find."""
    roots = np.arange(n_nodes)
    while (roots[sources] != roots[targets]).any():
        endpoint_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
