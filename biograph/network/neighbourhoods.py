"""Neighbourhood metrics that avoid enumerating all pairs of a hub's neighbours."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograph.network.structure import Network
from biograph.operators.grid import grid_join
from biograph.session import estimate_partitions
from biograph.storage.scratch import materialize

# 2 ** 11 registers per sketch give a relative standard error of about 2.3%.
SKETCH_BITS = 11

FALSE_NEGATIVE_RATE = 0.001

_SIGNATURE_LENGTH = 3
_NEIGHBOURS_PER_CHUNK = 1_024
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_TASK = 3_000_000


def count_triangles(network: Network) -> DataFrame:
    """Return each ``node`` with its ``degree``, ``triangles`` and ``clustering`` coefficient.

    Edges are oriented towards the higher-degree endpoint. This bounds the out-degree by
    sqrt(2 * number of edges), leaves hubs with few outgoing edges, and finds each triangle once.
    """
    is_low_to_high = F.struct("degree", "node") < F.struct(
        F.col("neighbour_degree").alias("degree"), F.col("neighbour").alias("node")
    )
    oriented_arcs = network.arcs_with_degrees().filter(is_low_to_high)
    adjacency = materialize(
        oriented_arcs.groupBy("node").agg(F.collect_list("neighbour").alias("above"))
    )
    triangles = (
        adjacency.withColumn("middle", F.explode("above"))
        .join(adjacency.toDF("middle", "above_middle"), "middle")
        .withColumn("top", F.explode(F.array_intersect("above", "above_middle")))
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("node", "middle", "top")).alias("node")
    )
    counts = triangle_nodes.groupBy("node").agg(F.count("*").alias("triangles"))
    max_triangles = F.col("degree") / 2 * (F.col("degree") - 1)
    clustering = F.coalesce(F.try_divide("triangles", max_triangles), F.lit(0.0))
    nodes = network.nodes.join(counts, "node", "left").fillna({"triangles": 0})
    return nodes.withColumn("clustering", clustering)


def estimate_two_hop_reach(
    network: Network, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and estimated two-hop ``reach``, including itself.

    Neighbourhoods are shuffled as HyperLogLog sketches, whose size is bounded even for hubs.
    """
    self_loops = network.nodes.select("node", F.col("node").alias("neighbour"))
    one_hop = (
        network.arcs.select("node", "neighbour").unionByName(self_loops).groupBy("node")
    )
    sketches = materialize(
        one_hop.agg(F.hll_sketch_agg("neighbour", sketch_bits).alias("near"))
    )
    degree = F.count("*")
    reach = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("near")), degree + 1)
    neighbour_sketches = network.arcs.join(
        sketches.toDF("neighbour", "near"), "neighbour"
    )
    return neighbour_sketches.groupBy("node").agg(
        degree.alias("degree"), reach.alias("reach")
    )


def find_similar_nodes(
    network: Network,
    threshold: float = 0.5,
    min_degree: int = 5,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return pairs ``node_a`` < ``node_b`` whose neighbour ``jaccard`` is at least ``threshold``.

    Candidates are generated as in `generate_candidate_pairs`, which misses a qualifying pair with
    probability at most ``false_negative_rate``. Each candidate is verified against the full
    neighbour sets, so there are no false positives and ``shared_neighbours`` is exact.
    """
    adjacency = _build_adjacency_lists(network, min_degree)
    pairs = materialize(
        _find_colliding_pairs(adjacency, threshold, min_degree, false_negative_rate)
    )
    is_single_chunk = F.col("large_degree") <= _NEIGHBOURS_PER_CHUNK
    single_chunk_lists = adjacency.filter(
        F.col("degree") <= _NEIGHBOURS_PER_CHUNK
    ).select("node", "around")
    intersection_size = (
        F.size(F.array_intersect("around", "other"))
        .cast("bigint")
        .alias("shared_neighbours")
    )
    single_chunk_overlaps = (
        pairs.filter(is_single_chunk)
        .join(single_chunk_lists.toDF("small", "around"), "small")
        .join(single_chunk_lists.toDF("large", "other"), "large")
        .select(*pairs.columns, intersection_size)
    )
    arcs = adjacency.filter(F.col("degree") >= threshold * _NEIGHBOURS_PER_CHUNK)
    arcs = arcs.select("node", F.explode("around"))
    overlaps = single_chunk_overlaps.union(
        pairs.filter(~is_single_chunk)
        .join(arcs.toDF("small", "neighbour"), "small")
        .join(arcs.toDF("large", "neighbour"), ["large", "neighbour"])
        .groupBy(*pairs.columns)
        .count()
    )
    shared_count = F.col("shared_neighbours")
    jaccard = shared_count / (
        F.col("small_degree") + F.col("large_degree") - shared_count
    )
    return overlaps.filter(jaccard >= threshold).select(
        F.least("small", "large").alias("node_a"),
        F.greatest("small", "large").alias("node_b"),
        shared_count,
        jaccard.alias("jaccard"),
    )


def generate_candidate_pairs(
    network: Network,
    threshold: float,
    min_degree: int,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return distinct (``small``, ``large``) node pairs that share a signature, with their degrees.

    Uses bottom-k MinHash: under each of several pseudo-random permutations, a node's signature is
    its first three neighbours. Two signatures match only if the first three nodes in the union of
    both neighbour sets are shared. Similar nodes are therefore likely to collide, while nodes with
    only one or two hubs in common never do.
    """
    return _find_colliding_pairs(
        _build_adjacency_lists(network, min_degree),
        threshold,
        min_degree,
        false_negative_rate,
    )


def _build_adjacency_lists(network: Network, min_degree: int) -> DataFrame:
    """Collect each node's neighbours into bounded ``around`` chunks, each with a unique ``id``."""
    spark = network.edges.sparkSession
    num_arcs = 2 * network.edges.count()
    chunk_index = F.pmod(
        F.xxhash64("neighbour"), F.ceil(F.col("degree") / _NEIGHBOURS_PER_CHUNK)
    )
    return materialize(
        network.arcs.join(network.nodes.filter(F.col("degree") >= min_degree), "node")
        .withColumn("part", chunk_index)
        .repartition(
            estimate_partitions(spark, num_arcs, _ROWS_PER_TASK), "node", "part"
        )
        .groupBy("node", "degree", "part")
        .agg(F.collect_list("neighbour").alias("around"))
        .select(F.monotonically_increasing_id().alias("id"), "node", "degree", "around")
    )


def _find_colliding_pairs(
    adjacency: DataFrame, threshold: float, min_degree: int, false_negative_rate: float
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
        raise ValueError("threshold and miss_chance must lie between 0 and 1")
    min_overlap = math.ceil(
        2 * threshold * max(min_degree, 1) / (1 + threshold) - _ROUNDING_TOLERANCE
    )
    signature_length = min(_SIGNATURE_LENGTH, min_overlap)
    collision_prob = math.prod(
        (min_overlap - i) / (min_overlap / threshold - i)
        for i in range(signature_length)
    )
    num_permutations = (
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    signatures = materialize(
        _find_shared_signatures(adjacency, num_permutations, signature_length)
    )
    sides = [
        signatures.toDF(name, f"{name}_degree", "signature")
        for name in ("small", "large")
    ]
    small_degree = F.col("small_degree")
    large_degree = F.col("large_degree")
    is_ordered = (small_degree < large_degree) | (
        (small_degree == large_degree) & (F.col("small") < F.col("large"))
    )
    collisions = grid_join(sides, "signature").filter(
        is_ordered & (small_degree / large_degree >= threshold)
    )
    return collisions.drop("signature").distinct()


def _find_shared_signatures(
    adjacency: DataFrame, num_permutations: int, signature_length: int
) -> DataFrame:
    """Return ``node``, ``degree`` and ``signature`` for signatures that occur more than once.

    Nearly all signatures are unique, so they are shuffled once as (id, hash) pairs and dropped.
    """

    def take_smallest(hashes: Column) -> Column:
        return F.slice(F.sort_array(hashes), 1, signature_length)

    num_partitions = estimate_partitions(
        adjacency.sparkSession, num_permutations * adjacency.count(), _ROWS_PER_TASK
    )
    min_hashes = (
        adjacency.withColumn("around", F.transform("around", lambda n: F.xxhash64(n)))
        .repartition(num_partitions, "id")
        .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(num_permutations))))
        .withColumn(
            "around",
            take_smallest(F.transform("around", lambda n: F.xxhash64("order", n))),
        )
    )
    is_single_chunk = F.col("degree") <= _NEIGHBOURS_PER_CHUNK
    single_chunk = min_hashes.filter(is_single_chunk).select(
        "id", F.xxhash64("around").alias("signature")
    )
    multi_chunk = min_hashes.filter(~is_single_chunk).groupBy("node", "order")
    multi_chunk = multi_chunk.agg(
        F.min("id"), F.xxhash64(take_smallest(F.flatten(F.collect_list("around"))))
    )
    return (
        single_chunk.union(multi_chunk.drop("node", "order"))
        .repartition(num_partitions, "signature")
        .withColumn("holders", F.count("*").over(Window.partitionBy("signature")))
        .filter(F.col("holders") > 1)
        .join(adjacency, "id")
        .select("node", "degree", "signature")
    )
