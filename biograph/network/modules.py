"""Connectivity statistics for the subgraphs induced by many overlapping groups of nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.functions.numbers import total
from biograph.network.components import compute_component_labels
from biograph.network.structure import Network
from biograph.operators.grid import grid_join
from biograph.storage.scratch import materialize


def compute_group_modules(network: Network, memberships: DataFrame) -> DataFrame:
    """Count ``nodes``, ``edges`` and ``modules`` per ``group``, with the ``largest_module`` size.

    ``memberships`` must have distinct rows of ``group`` and ``node``. Modules are the connected
    components of a group's induced subgraph. Each membership becomes a node in one large network,
    so all groups are processed together and even a very large group is spread across partitions.
    """
    members = materialize(
        memberships.withColumn("member", F.monotonically_increasing_id())
    )
    intra_edges = materialize(_find_intra_group_edges(network, members))
    labels = compute_component_labels(intra_edges.select("member", "fellow")).toDF(
        "member", "label"
    )
    by_module = members.join(labels, "member", "left").groupBy(
        "group", F.coalesce("label", "member")
    )
    module_stats = (
        by_module.count()
        .groupBy("group")
        .agg(
            total("count").alias("nodes"),
            F.count("*").alias("modules"),
            F.max("count").alias("largest_module"),
        )
    )
    edge_counts = intra_edges.groupBy("group").agg(F.count("*").alias("edges"))
    group_stats = module_stats.join(edge_counts, "group", "left").fillna({"edges": 0})
    return group_stats.select("group", "nodes", "edges", "modules", "largest_module")


def _find_intra_group_edges(network: Network, members: DataFrame) -> DataFrame:
    """Find the edges whose endpoints belong to the same group.

    Each edge is expanded only by the groups of the endpoint with fewer memberships, which avoids
    join fan-out on hubs.
    """
    sort_key = F.struct(F.count("*").alias("groups"), "node").alias("load")
    group_counts = materialize(members.groupBy("node").agg(sort_key))
    arcs = (
        network.arcs.join(group_counts, "node")
        .join(group_counts.toDF("neighbour", "neighbour_load"), "neighbour")
        .filter(F.col("load") < F.col("neighbour_load"))
        .select("node", "neighbour")
    )
    neighbour_members = members.select("group", "node", "member").toDF(
        "group", "neighbour", "fellow"
    )
    candidates = grid_join([materialize(arcs), members], "node")
    return candidates.join(neighbour_members, ["group", "neighbour"]).select(
        "group", "member", "fellow"
    )
