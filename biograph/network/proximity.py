"""Network proximity between node sets, scored against a degree-matched random baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.network.distances import compute_distances_to_sets
from biograph.network.structure import Network
from biograph.operators.ranking import top_n_per_group
from biograph.storage.scratch import materialize

NODES_PER_BIN = 100
NUM_RANDOM_SAMPLES = 100


def compute_proximity_scores(
    network: Network,
    anchors: DataFrame,
    probes: DataFrame,
    nodes_per_bin: int = NODES_PER_BIN,
    draws: int = NUM_RANDOM_SAMPLES,
) -> DataFrame:
    """Score each ``topic``'s probe-to-nearest-anchor distance against degree-matched random nodes.

    Both inputs contain distinct (``topic``, ``node``) rows. The result counts the ``anchors`` in
    the network and the ``probes`` reachable from them. It also has the probes' ``mean_distance``,
    the ``expected_distance`` if each were replaced by a random reachable node of similar degree,
    and the ``z_score``, which is negative when the probes are closer than expected.

    The baseline uses ``draws`` pseudo-random nodes per degree bin, so the number of distances per
    topic is independent of network size. A probe is excluded from the comparison if none of the
    nodes sampled from its bin is reachable from the topic's anchors.
    """
    anchors = materialize(anchors.join(network.nodes, "node", "left_semi"))
    anchor_counts = anchors.groupBy("topic").agg(F.count("*").alias("anchors"))
    node_bins = network.nodes.select(
        "node", _assign_degree_bin(network, nodes_per_bin).alias("bin")
    )
    probes = materialize(probes.join(anchor_counts, "topic").join(node_bins, "node"))
    sampled_nodes = top_n_per_group(
        node_bins, ["bin"], [F.xxhash64("node")], draws
    ).drop("position")
    controls = (
        probes.select("topic", "bin").distinct().join(materialize(sampled_nodes), "bin")
    )
    query_nodes = (
        probes.select("topic", "node")
        .union(controls.select("topic", "node"))
        .distinct()
    )
    distances = compute_distances_to_sets(network, anchors, materialize(query_nodes))

    baseline = controls.join(distances, ["topic", "node"]).groupBy("topic", "bin")
    baseline = baseline.agg(
        F.avg("hops").alias("mean"), F.var_pop("hops").alias("variance")
    )
    stddev = F.sqrt(F.sum("variance"))
    return (
        probes.join(distances, ["topic", "node"])
        .join(baseline, ["topic", "bin"], "left")
        .groupBy("topic", "anchors")
        .agg(
            F.count("*").alias("probes"),
            F.avg("hops").alias("mean_distance"),
            F.avg("mean").alias("expected_distance"),
            F.try_divide(F.sum(F.col("hops") - F.col("mean")), stddev).alias("z_score"),
        )
    )


def _assign_degree_bin(network: Network, nodes_per_bin: int) -> Column:
    """Assign log2 degree bins, merged from the highest down until each has enough nodes."""
    log2_degree = F.floor(F.log2("degree"))
    # Safe to collect: one row per power of two, so at most 64.
    histogram = network.nodes.groupBy(log2_degree.alias("octave")).count().collect()
    lower_bounds, bin_size = [], 0
    for bound, node_count in sorted(histogram, reverse=True):
        bin_size += node_count
        if bin_size >= nodes_per_bin:
            lower_bounds.append(bound)
            bin_size = 0
    # The lowest bin has no lower bound, so it includes any remaining nodes.
    return F.coalesce(
        *(F.when(log2_degree >= bound, bound) for bound in lower_bounds[:-1]), F.lit(0)
    )
