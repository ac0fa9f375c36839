"""Strongly connected components of a directed network.

Each node finds its minimum ancestor and minimum descendant under a pseudo-random ordering. All
members of a component share both values, so an arc whose endpoints differ in either lies on no
cycle and is dropped. When both values are the same node, that node labels a complete component.
The remaining arcs are processed again under a different ordering.

Node tables are always joined with a sort-merge hint. They compress so well that Spark would
otherwise broadcast them, sending every node through the driver on each of many passes.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.structure import EDGE_COLUMNS
from biograph.operators.unions import union_all
from biograph.session import run_concurrently
from biograph.storage.scratch import advance, materialize, release


def find_strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its component ID (``loop``) and component ``size``.

    ``arcs`` must be materialized, with distinct (source, target) pairs of bigint nodes and no
    self-loops. A component is identified by its smallest node. ``incoming`` and ``outgoing`` are a
    node's in-degree and out-degree within its component.
    """
    endpoints = F.posexplode(F.array(*EDGE_COLUMNS)).alias("is_head", "node")
    members = (
        _find_intra_component_arcs(arcs.toDF(*EDGE_COLUMNS))
        .select("label", endpoints)
        .groupBy("label", "node")
    )
    members = materialize(
        members.agg(
            F.sum("is_head").alias("incoming"),
            F.sum(1 - F.col("is_head")).alias("outgoing"),
        )
    )
    components = members.groupBy("label").agg(
        F.min("node").alias("loop"), F.count("*").alias("size")
    )
    labelled = members.join(materialize(components).hint("merge"), "label")
    return labelled.select("node", "loop", "size", "incoming", "outgoing")


def _find_intra_component_arcs(arcs: DataFrame) -> DataFrame:
    component_arcs = []
    for attempt in count():
        arcs = materialize(_trim_dead_ends(arcs))
        if component_arcs and arcs.isEmpty():
            return union_all(component_arcs)
        directions = [arcs, arcs.select(*reversed(EDGE_COLUMNS))]
        searches = (
            partial(_find_min_ancestors, direction, attempt) for direction in directions
        )
        ancestors, descendants = run_concurrently(arcs.sparkSession, searches)
        labels = ancestors.toDF("node", "label").join(
            descendants.toDF("node", "other").hint("merge"), "node"
        )
        tails, heads = (
            labels.withColumnRenamed("node", endpoint).hint("merge")
            for endpoint in EDGE_COLUMNS
        )
        arcs = materialize(arcs.join(tails, "a").join(heads, ["b", "label", "other"]))
        release(ancestors, descendants)
        component_arcs.append(arcs.filter(F.col("label") == F.col("other")))
        arcs = arcs.filter(F.col("label") != F.col("other")).select(*EDGE_COLUMNS)


def _trim_dead_ends(arcs: DataFrame) -> DataFrame:
    """Keep only arcs whose source has an incoming arc and whose target has an outgoing arc."""
    heads, tails = (
        arcs.select(F.col(endpoint).alias(join_key)).distinct()
        for endpoint, join_key in ("ba", "ab")
    )
    with_predecessor = arcs.join(heads.hint("merge"), "a", "left_semi")
    return with_predecessor.join(tails.hint("merge"), "b", "left_semi").select(
        *EDGE_COLUMNS
    )


def _find_min_ancestors(arcs: DataFrame, attempt: int) -> DataFrame:
    """Return each ``node`` with its minimum ancestor by hash (``first``), which may be itself.

    Each node also receives the value of its current minimum ancestor. This pointer jumping speeds
    up convergence on long paths.
    """
    arcs = arcs.toDF("sender", "node")
    nodes = arcs.select(F.explode(F.array("sender", "node")).alias("node")).distinct()
    state = materialize(
        nodes.withColumns({"first": F.col("node"), "changed": F.lit(True)})
    )
    # The hash is one-to-one on bigints, so the ordering has no ties.
    min_ancestor = F.min_by("first", F.xxhash64(F.lit(attempt), "first"))
    while not state.filter("changed").isEmpty():
        routes = arcs.union(state.select("first", "node"))
        senders = state.select("node", "first").toDF("sender", "first")
        messages = routes.join(senders.hint("merge"), "sender")
        current = state.select("node", "first", F.col("first").alias("before"))
        candidates = current.unionByName(
            messages.drop("sender"), allowMissingColumns=True
        ).groupBy("node")
        changed = (min_ancestor != F.max("before")).alias("changed")
        state = advance(state, candidates.agg(min_ancestor.alias("first"), changed))
    return advance(state, state.drop("changed"))
