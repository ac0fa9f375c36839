"""Connected components by iterative graph contraction.

Each node points to the minimum of its neighbourhood, including itself, under a pseudo-random
ordering, and the resulting trees are contracted into single nodes. The network shrinks by a
constant factor per pass, so even long paths need only logarithmically many passes, each cheaper
than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.structure import ARC_COLUMNS, EDGE_COLUMNS
from biograph.operators.mapping import to_bidirectional_edges, to_unordered_pairs
from biograph.storage.scratch import advance, materialize, release

_POINTER_JUMPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and component ``size``.

    ``edges`` must be materialized and have two bigint endpoint columns. Duplicates are allowed.
    """
    labels = compute_component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(materialize(components), "label").drop("label")


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` that uniquely identifies its connected component."""
    edges, merge_maps = edges.toDF(*EDGE_COLUMNS), []
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(_find_merge_targets(edges))
        edges = advance(edges, relabel_edges(edges, merge_maps[-1]).distinct())
    labels = merge_maps[-1]
    for merge_map in reversed(merge_maps[:-1]):
        labels = merge_map.join(labels.toDF("label", "later"), "label", "left")
        labels = labels.select("node", F.coalesce("later", "label").alias("label"))
    labels = materialize(labels)
    release(*merge_maps)
    return labels


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels and drop the resulting self-loops."""
    property_columns = edges.drop(*EDGE_COLUMNS).columns
    for endpoint in EDGE_COLUMNS:
        edges = edges.join(labels.toDF(endpoint, f"label_{endpoint}"), endpoint)
    return to_unordered_pairs(
        edges, ("label_a", "label_b"), EDGE_COLUMNS, *property_columns
    )


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    # The hash is one-to-one on bigints, so the ordering has no ties.
    node_hash = F.xxhash64("node")
    neighbour_hash = F.xxhash64("neighbour")
    parent = F.when(
        F.min(neighbour_hash) < node_hash, F.min_by("neighbour", neighbour_hash)
    ).otherwise(F.col("node"))
    arcs = to_bidirectional_edges(edges, EDGE_COLUMNS, ARC_COLUMNS)
    pointers = materialize(arcs.groupBy("node").agg(parent.alias("label")))
    targets = pointers
    for _ in range(_POINTER_JUMPS):
        targets = targets.join(pointers.toDF("label", "next"), "label")
        targets = targets.select("node", F.col("next").alias("label"))
    return advance(pointers, targets)
