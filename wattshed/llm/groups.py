"""Label each cluster of near duplicates with its minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.components import connected_components
from wattshed.operators.joins import materialize_lookup
from wattshed.sources.folders import checkpoint

# The graph is contracted in parallel until at most this many edges (16 MB) remain.
MAX_EDGES_IN_TASK = 1_000_000


def find_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component_id`, the minimum `first_id` in its component.

    `nodes_df` has columns `node` and `first_id`; `edges_df` has `node` and `neighbour`.
    """
    components_df = connected_components(edges_df, MAX_EDGES_IN_TASK)
    members_df = checkpoint(
        components_df.join(nodes_df.select("node", "first_id"), "node")
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return members_df.join(materialize_lookup(min_ids_df), "component").select(
        "node", "component_id"
    )
