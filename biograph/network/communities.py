"""Community detection by greedy multi-level modularity optimization.

This is the Louvain method (Blondel et al., 2008) with synchronous updates. To keep neighbours from
oscillating between communities, each pass skips a pseudo-random quarter of the nodes, and only one
of two singleton nodes may join the other. Passes and levels repeat while modularity improves.
Finally, any disconnected community is split into its connected components.

Non-hub nodes evaluate candidate labels within their `Blocks`. Only the candidates of hubs, which
can be as numerous as the nodes, are expanded into rows. Within a level, a label is the hash of the
node it originated from.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.blocks import Block, Blocks, Parcel, opened
from biograph.network.components import compute_component_labels, relabel_edges
from biograph.network.structure import EDGE_COLUMNS, Network
from biograph.storage.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_all,
    release,
)

MIN_GAIN = 0.002


def find_communities(network: Network, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each ``node`` with its ``degree``, ``community`` and community ``size``.

    A community is identified by its smallest node. The search stops once a whole level improves
    modularity by less than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    total_volume = max(2 * network.edges.count(), 1)
    members = network.nodes.select("node", F.col("node").alias("label"))
    level = Network(
        network.edges.withColumn("weight", F.lit(1)), network.arcs_per_shard
    )
    level.nodes = network.nodes
    volumes = network.nodes.toDF("node", "volume")
    while True:
        assignments, gain = _optimize_level(level, volumes, total_volume, min_gain)
        members = members.join(
            assignments.select("node", "label").toDF("label", "joined"), "label"
        )
        members = members.select("node", F.col("joined").alias("label"))
        if gain < min_gain:
            break
        level, volumes = _contract_communities(level, assignments)
    members = materialize(
        _split_disconnected_communities(network, materialize(members))
    )
    communities = members.groupBy("label").agg(
        F.min("node").alias("community"), F.count("*").alias("size")
    )
    return members.join(materialize(communities), "label").drop("label")


def _optimize_level(
    level: Network, volumes: DataFrame, total_volume: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run `_move_nodes` on one level and map each hashed ``label`` back to a node of that level."""
    to_hubs = None
    if level.hubs is not None:
        hubs = volumes.join(level.hubs, "node", "left_semi").toDF(
            "neighbour", "hub_volume"
        )
        to_hubs = materialize(level.arcs.join(materialize(hubs), "neighbour"))
    # A community that covers its whole component has no edges left, so it belongs to no block.
    connected = materialize(volumes.join(level.nodes, "node", "left_semi"))
    isolated = volumes.join(level.nodes, "node", "left_anti").withColumn(
        "label", F.col("node")
    )
    with Blocks(level, "weight") as blocks:
        choose_labels = partial(_choose_labels, level, blocks, to_hubs, total_volume)
        assignments, gain = _move_nodes(
            choose_labels, connected, total_volume, min_gain
        )
    lookup = volumes.groupBy(F.xxhash64("node").alias("label")).agg(
        F.min("node").alias("name")
    )
    relabelled = assignments.join(lookup, "label").select(
        "node", "volume", F.col("name").alias("label")
    )
    return materialize(relabelled.union(isolated)), gain


def _move_nodes(
    choose_labels: Callable[[DataFrame, int], DataFrame],
    volumes: DataFrame,
    total_volume: int,
    min_gain: float,
) -> tuple[DataFrame, float]:
    """Return the best ``label`` found per node and the modularity gain over singletons."""
    state = best_state = volumes.withColumn("label", F.xxhash64("node"))
    modularities, pass_results = [], []
    for pass_number in count():
        pass_results.append(materialize_with_cleanup(choose_labels, state, pass_number))
        modularity = (
            pass_results[-1].agg(F.sum("quality")).first()[0] or 0.0
        ) / total_volume
        gain = modularity - max(modularities, default=-float("inf"))
        modularities.append(modularity)
        if gain > 0:
            best_state = state
        if gain < min_gain:
            release(*pass_results[:-3])
            return best_state, max(modularities) - modularities[0]
        state = pass_results[-1].drop("quality")


def _choose_labels(
    level: Network,
    blocks: Blocks,
    to_hubs: DataFrame | None,
    total_volume: int,
    state: DataFrame,
    number: int,
) -> DataFrame:
    """Return each node's highest-gain ``label`` and its contribution to the current ``quality``."""
    label_volumes = state.groupBy("label").agg(F.sum("volume").alias("label_volume"))
    current = state.join(materialize(label_volumes).hint("merge"), "label")
    # A node may only move to labels below this limit.
    if number == 0:
        label_limit = F.col("label")
    else:
        is_active = F.pmod(F.xxhash64("node", F.lit(str(number))), F.lit(4)) != 0
        label_limit = F.when(is_active, 2**63 - 1).otherwise(-(2**63))
    current = (current if to_hubs is None else materialize(current)).withColumn(
        "below", label_limit
    )
    non_hub_labels = blocks.finish(
        blocks.step(blocks.place(current), _send_labels),
        partial(_choose_block_labels, total_volume, level.arcs_per_shard),
        "volume bigint, label bigint, quality double",
    )
    if to_hubs is None:
        return non_hub_labels
    return non_hub_labels.union(
        _choose_hub_labels(level.hubs, to_hubs, current, total_volume)
    )


def _send_labels(block: Block, rows: pa.Table) -> Iterator[Parcel]:
    order = np.argsort(block.find(rows["node"]))
    local_state = [
        rows[name].to_numpy()[order]
        for name in ("label", "label_volume", "volume", "below")
    ]
    yield block.keep("own", local_state)
    for route in block.routes:
        yield Parcel(route.block, [values[route.offered] for values in local_state[:2]])


def _choose_block_labels(
    total_volume: int, most_arcs: int, block: Block, mail: pa.Table
) -> pa.Table:
    """Choose the best label for each non-hub node in a block, breaking ties by smallest label."""
    ((own_label, own_total, volume, label_limit),), num_nodes = opened(
        mail, "own"
    ), len(block.nodes)
    labels, totals = map(
        np.concatenate, zip((own_label, own_total), *opened(mail), strict=True)
    )
    labels, label_codes = np.unique(labels, return_inverse=True)
    label_volume = np.empty(len(labels))
    label_volume[label_codes] = totals
    stay_keys = np.arange(num_nodes) << 32 | label_codes[:num_nodes]
    move_keys = (
        block.around.owners << 32 | label_codes[num_nodes:][block.around.members]
    )
    candidates, candidate_idx = np.unique(
        np.concatenate([stay_keys, move_keys]), return_inverse=True
    )
    link_weights = np.bincount(
        candidate_idx[num_nodes:], block.around.weights, len(candidates)
    )
    (node_idx, label_idx), stay_idx = (
        np.divmod(candidates, 1 << 32),
        candidate_idx[:num_nodes],
    )

    quality = link_weights - volume[node_idx] / total_volume * label_volume[label_idx]
    gain = np.where(labels[label_idx] < label_limit[node_idx], quality, -np.inf)
    gain[stay_idx] = quality[stay_idx] + volume / total_volume * volume
    max_gain = np.maximum.reduceat(
        gain, np.searchsorted(node_idx, np.arange(num_nodes))
    )
    best_idx = np.flatnonzero(gain == max_gain[node_idx])
    best_labels = labels[
        label_idx[best_idx[np.searchsorted(node_idx[best_idx], np.arange(num_nodes))]]
    ]
    columns = {
        "node": block.nodes,
        "volume": volume,
        "label": best_labels,
        "quality": quality[stay_idx],
    }
    return pa.table(columns).filter(block.degrees <= most_arcs)


def _choose_hub_labels(
    hubs: DataFrame, to_hubs: DataFrame, current: DataFrame, total_volume: int
) -> DataFrame:
    """Choose the best label for each hub, using the same rule as `_choose_block_labels`."""
    is_current = F.col("stays")
    volume = F.col("volume")
    label_volume = F.col("label_volume")
    move_candidates = to_hubs.join(current.hint("merge"), "node").selectExpr(
        "neighbour AS node", "hub_volume AS volume", "label", "label_volume", "weight"
    )
    hub_state = current.join(hubs, "node", "left_semi")
    candidates = (
        hub_state.drop("below")
        .withColumns({"weight": F.lit(0), "stays": F.lit(True)})
        .unionByName(move_candidates.withColumn("stays", F.lit(False)))
        .groupBy("node", "volume", "label", "label_volume")
        .agg(F.sum("weight").alias("links"), F.max("stays").alias("stays"))
        .join(hub_state.select("node", "below"), "node")
    )
    can_move = F.col("label") < F.col("below")
    quality = F.col("links") - volume / total_volume * label_volume
    gain = quality + F.when(is_current, volume / total_volume * volume).otherwise(0)
    sort_key = F.when(
        is_current | can_move, F.struct(gain, F.bitwise_not("label"), "label")
    )
    return candidates.groupBy("node", "volume").agg(
        F.max(sort_key)["label"].alias("label"),
        F.sum(F.when(is_current, quality)).alias("quality"),
    )


def _contract_communities(
    level: Network, assignments: DataFrame
) -> tuple[Network, DataFrame]:
    """Contract each community into one node and return the weighted network and its volumes."""
    cross_edges = relabel_edges(level.edges, assignments.select("node", "label"))
    edges, volumes = materialize_all(
        cross_edges.groupBy(*EDGE_COLUMNS).agg(F.sum("weight").alias("weight")),
        assignments.groupBy("label").sum("volume").toDF("node", "volume"),
    )
    return Network(edges, level.arcs_per_shard), volumes


def _split_disconnected_communities(network: Network, members: DataFrame) -> DataFrame:
    """Return nodes and degrees, labelled by connected component within each community."""
    intra_edges = network.edges.join(members.toDF("a", "label"), "a")
    intra_edges = intra_edges.join(members.toDF("b", "label"), ["b", "label"]).select(
        *EDGE_COLUMNS
    )
    components = network.nodes.join(
        compute_component_labels(materialize(intra_edges)), "node", "left"
    )
    return components.withColumn("label", F.coalesce("label", "node"))
