"""Exact node-to-set distance queries that avoid traversing the whole network.

Most short paths pass through hubs. A full breadth-first search from each of a few landmark hubs
gives every pair an upper bound: the length of its shortest path through a landmark. Any shorter
path must avoid the landmarks and is found by a bidirectional search, which stops when the frontiers
meet or can no longer improve on the bound (Farhan et al., "A Highly Scalable Labelling Approach for
Exact Distance Queries in Complex Networks", 2019).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.network.paths import compute_hops_from_each_source
from biograph.network.structure import EDGE_COLUMNS, Network, SendFn
from biograph.storage.scratch import (
    advance,
    materialize_with_cleanup,
    materialize,
    release,
)

LANDMARKS = 8

_QUERY_KEYS = ["topic", "origin"]


def compute_distances_to_sets(
    network: Network,
    anchors: DataFrame,
    questions: DataFrame,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Return the ``hops`` from each queried ``node`` to the nearest anchor of its ``topic``.

    ``anchors`` and ``questions`` must be materialized, with distinct rows of ``topic`` and
    ``node``. Unreachable pairs are omitted.
    """
    hubs = materialize(network.nodes.orderBy(F.desc("degree"), "node").limit(landmarks))
    questions = questions.select("topic", "node").toDF(*_QUERY_KEYS)
    state = materialize_with_cleanup(
        _estimate_distances_via_hubs, network, hubs, anchors, questions
    )
    edges = network.edges
    for endpoint in EDGE_COLUMNS:
        edges = edges.join(hubs.select("node").toDF(endpoint), endpoint, "left_anti")
    subgraph = Network(materialize(edges.select(*EDGE_COLUMNS)), network.arcs_per_shard)

    origins = questions.select("origin", F.col("origin").alias("node")).distinct()
    frontiers = [
        _SearchFrontier("origin", origins, subgraph),
        _SearchFrontier("topic", anchors, subgraph),
    ]
    with subgraph.messaging() as send:
        for depth in count():
            state = advance(state, _resolve_finished_queries(state, *frontiers, depth))
            if (open_queries := state.filter("open")).isEmpty():
                return state.dropna(subset="hops").selectExpr(
                    "topic", "origin AS node", "hops"
                )
            min(frontiers, key=lambda frontier: frontier.cost(open_queries)).step(
                send, open_queries
            )


class _SearchFrontier:
    """The last two BFS levels of the searches from all origins or from all topics' anchors."""

    def __init__(self, key: str, start: DataFrame, network: Network):
        self.key, self._degrees = key, network.nodes
        self.level = self._behind = start.select(key, "node")

    def cost(self, questions: DataFrame) -> int:
        """Return the number of rows the next step would send."""
        arc_count = (
            self._needed(questions).join(self._degrees, "node").agg(F.sum("degree"))
        )
        return arc_count.first()[0] or 0

    def step(self, send: SendFn, questions: DataFrame) -> None:
        """Expand by one level the searches that the given queries still need."""
        reached = send(self._needed(questions)).select(self.key, "node").distinct()
        visited = self.level.unionByName(self._behind)
        next_level = materialize(reached.join(visited, [self.key, "node"], "left_anti"))
        release(self._behind)
        self._behind, self.level = self.level, next_level

    def _needed(self, questions: DataFrame) -> DataFrame:
        return self.level.join(
            questions.select(self.key).distinct(), self.key, "left_semi"
        )


def _estimate_distances_via_hubs(
    network: Network, hubs: DataFrame, anchors: DataFrame, questions: DataFrame
) -> DataFrame:
    sources = sorted(hub.node for hub in hubs.collect())
    hub_distances = materialize(compute_hops_from_each_source(network, sources))
    hub_indexes = range(max(len(sources), 1))
    min_hops = F.array(*(F.min(F.col("hops")[i]) for i in hub_indexes))
    topic_distances = (
        anchors.join(hub_distances, "node")
        .groupBy("topic")
        .agg(min_hops.alias("onward"))
    )
    origin_distances = questions.join(
        hub_distances.withColumnRenamed("node", "origin"), "origin", "left"
    )
    path_lengths = F.array(
        *(F.col("hops")[i] + F.col("onward")[i] for i in hub_indexes)
    )
    hops = F.array_min(path_lengths).cast("int").alias("hops")
    return origin_distances.join(topic_distances, "topic", "left").select(
        *_QUERY_KEYS, hops, F.lit(True).alias("open")
    )


def _resolve_finished_queries(
    state: DataFrame, origins: _SearchFrontier, topics: _SearchFrontier, depth: int
) -> DataFrame:
    """Close queries whose frontiers intersect, are exhausted or cannot yield a shorter path."""
    for frontier in (origins, topics):
        sizes = frontier.level.groupBy(frontier.key).agg(
            F.count("*").alias(f"{frontier.key}_size")
        )
        state = state.join(sizes, frontier.key, "left")
    is_active = F.col("open") & (F.col("origin_size") + F.col("topic_size")).isNotNull()

    def find_overlaps(
        smaller: _SearchFrontier, larger: _SearchFrontier, condition: Column
    ) -> DataFrame:
        candidates = (
            state.filter(is_active & condition)
            .select(*_QUERY_KEYS)
            .join(smaller.level, smaller.key)
        )
        return candidates.join(larger.level, [larger.key, "node"], "left_semi").select(
            *_QUERY_KEYS
        )

    # For each query, enumerate the smaller frontier and look up its nodes in the larger one.
    origin_is_smaller = F.col("origin_size") <= F.col("topic_size")
    overlaps = (
        find_overlaps(origins, topics, origin_is_smaller)
        .union(find_overlaps(topics, origins, ~origin_is_smaller))
        .distinct()
    )
    hops = F.least("hops", "met")
    still_open = is_active & (hops.isNull() | (hops > depth + 1))
    updated = state.join(overlaps.withColumn("met", F.lit(depth)), _QUERY_KEYS, "left")
    return updated.select(*_QUERY_KEYS, hops.alias("hops"), still_open.alias("open"))
