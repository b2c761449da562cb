"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
shortens paths geometrically, never increases the edge count, and needs only a minimum per node, so
no adjacency list is ever collected in a single task.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.lookup import MAX_BROADCAST_BYTES, join_lookup
from landfall.workspace import materialize, materialize_result


def find_connected_components(
    edges_df: DataFrame,
    src_col: str,
    dst_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    The edges of a high-degree node are never shuffled to a single task: the per-node minimums are
    broadcast if they fit `max_broadcast_bytes`, and otherwise a salted join is used.
    """
    links = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links = materialize(links.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = materialize_result(
            edges_df.sparkSession,
            partial(_run_star_iteration, links, max_broadcast_bytes),
        )
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has a single edge, to a smaller node, or only edges to larger nodes."""
    endpoints_df = links.select(
        F.posexplode(F.array("root", "node")).alias("links_down", "end")
    )
    is_unconverged = (F.max("links_down") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _run_star_iteration(links: DataFrame, max_bytes: int) -> DataFrame:
    return _small_star(materialize(_large_star(links, max_bytes)), max_bytes)


def _with_min_neighbour(
    links: DataFrame, endpoint: str, other_endpoint: str, max_bytes: int
) -> DataFrame:
    """Add `lowest`, the minimum smaller neighbour of each edge's `endpoint`, or null if it has none."""
    min_neighbour_df = links.groupBy("node").agg(F.min("root").alias("lowest"))
    min_neighbour_df = materialize(min_neighbour_df.withColumnRenamed("node", endpoint))
    return join_lookup(
        links,
        min_neighbour_df,
        [endpoint],
        spread_by=other_endpoint,
        max_broadcast_bytes=max_bytes,
    )


def _large_star(links: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(links, "root", "node", max_bytes)
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_min_neighbour(links, "node", "root", max_bytes)
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
