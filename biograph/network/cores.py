"""Exact k-core decomposition.

Each node starts with its degree as an upper bound and lowers it to the largest k for which k of
its neighbours have a bound of at least k. At convergence, the bounds are the core numbers
(Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013).

With synchronous supersteps, convergence has a long tail: one node's bound drops by one, which in
turn lowers a neighbour with the same bound. Supersteps must therefore be cheap, so `Blocks` keep
their arcs and exchange only arrays of bounds. Long chains of nodes are shortened beforehand. If
convergence is still slow, as on a ladder graph, nodes with similar bounds are partitioned into
size-limited blocks and each task iterates its block to a local fixed point. Small networks use
only this last phase.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.network.blocks import Block, Blocks, Parcel, opened
from biograph.network.chains import Chains
from biograph.network.structure import Network, SendFn
from biograph.storage.scratch import advance, materialize, release

ARCS_PER_BLOCK = 2_000_000

_EXCHANGES = 400
_SUPERSTEPS_PER_CHECKPOINT = 8


def compute_core_numbers(
    network: Network, arcs_per_block: int = ARCS_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``core_number``."""
    chains = Chains(network)
    core_numbers = _converge_bounds_by_block(chains.shortened(), arcs_per_block)
    # All interior nodes of a chain have the same core number.
    representatives = chains.ways.groupBy("node").agg(F.min("last").alias("kept"))
    nodes = network.nodes.join(representatives, "node", "left").withColumn(
        "kept", F.coalesce("kept", "node")
    )
    return nodes.join(core_numbers.toDF("kept", "core_number"), "kept").drop("kept")


def _converge_bounds_by_block(network: Network, arcs_per_block: int) -> DataFrame:
    state = network.nodes.withColumns({"bound": F.col("degree"), "stale": F.lit(True)})
    if 2 * network.edges.count() > arcs_per_block:
        bounds, converged = _run_bound_supersteps(network, arcs_per_block)
        if converged:
            return bounds.select("node", "bound")
        state = bounds.withColumn("stale", F.lit(True))
    new_bound = F.coalesce("lowered", "bound")
    is_stale = F.col("lowest_heard") < new_bound
    with network.messaging() as send:
        while True:
            lowered = materialize(
                _compute_lowered_bounds(send, _assign_blocks(state, arcs_per_block))
            )
            if lowered.isEmpty():
                return state.select("node", "bound")
            min_received = (
                send(lowered)
                .groupBy("node")
                .agg(F.min("lowered").alias("lowest_heard"))
            )
            updated = state.join(lowered, "node", "left").join(
                min_received, "node", "left"
            )
            updated = updated.select(
                "node", "degree", new_bound.alias("bound"), is_stale.alias("stale")
            )
            state = advance(state, updated)
            release(lowered)


def _run_bound_supersteps(
    network: Network, arcs_per_block: int
) -> tuple[DataFrame, bool]:
    """Run supersteps until convergence or the iteration limit.

    Return each ``node`` with its ``degree`` and ``bound``, and whether the bounds converged.
    """
    with Blocks(network, arcs_per_block=arcs_per_block) as blocks:
        messages = checkpoint = blocks.start(
            lambda block: _send_bounds(block, block.degrees, 0)
        )
        for _ in range(0, _EXCHANGES, _SUPERSTEPS_PER_CHECKPOINT):
            for _ in range(_SUPERSTEPS_PER_CHECKPOINT):
                messages = blocks.step(messages, _receive_bounds)
            messages = checkpoint = advance(checkpoint, messages)
            if converged := messages.filter(F.col("changes") > 0).isEmpty():
                break
        bounds = blocks.finish(
            messages, _build_bounds_table, "degree bigint, bound bigint"
        )
        return advance(checkpoint, bounds), converged


def _send_bounds(block: Block, bounds: np.ndarray, changes: int) -> Iterator[Parcel]:
    """Send bounds to neighbours. Hubs receive only a count per bound."""
    yield block.keep("bounds", bounds, changes=changes)
    packed_keys = block.pools.owners << 32 | bounds[block.pools.members]
    keys, count = np.unique(packed_keys, return_counts=True)
    pool, level = np.divmod(keys, 1 << 32)
    downcast_bounds = bounds.astype(np.min_scalar_type(bounds.max()))
    for route in block.routes:
        route_slice = slice(
            *np.searchsorted(pool, [route.pools.start, route.pools.stop])
        )
        histograms = (
            pool[route_slice] - route.pools.start,
            level[route_slice],
            count[route_slice],
        )
        yield Parcel(route.block, (downcast_bounds[route.offered], *histograms))


def _receive_bounds(block: Block, mail: pa.Table) -> Iterator[Parcel]:
    (bounds,), adjacency = opened(mail, "bounds"), block.around
    neighbour_bounds, pools, levels, counts = zip(*opened(mail), strict=True)
    hubs = (route.hubs[pool] for route, pool in zip(block.routes, pools, strict=True))
    owner = np.concatenate([adjacency.owners, *hubs])
    level = np.concatenate(
        [np.concatenate(neighbour_bounds)[adjacency.members], *levels]
    )
    count = np.concatenate([np.ones(len(adjacency.members), np.int64), *counts])
    needs_update = np.bincount(owner, count * (level >= bounds[owner])) < bounds
    rows = np.flatnonzero(needs_update[owner])
    new_bounds = bounds.copy()
    new_bounds[needs_update] = _compute_h_indexes(owner[rows], level[rows], count[rows])
    return _send_bounds(block, new_bounds, int(needs_update.sum()))


def _build_bounds_table(block: Block, mail: pa.Table) -> pa.Table:
    (bounds,) = opened(mail, "bounds")
    return pa.table({"node": block.nodes, "degree": block.degrees, "bound": bounds})


def _assign_blocks(state: DataFrame, arcs_per_block: int) -> DataFrame:
    """Assign each node to a ``block`` of at most roughly ``arcs_per_block`` arcs.

    All bounds between consecutive powers of two share a block if they fit. Otherwise each bound is
    hash-partitioned into as many blocks as it needs.
    """
    log2_bucket = F.floor(F.log2("bound"))
    # The number of distinct bounds is at most about the square root of the arc count.
    arc_counts = state.groupBy("bound").agg(F.sum("degree").alias("arcs"))
    fits_in_block = (
        F.sum("arcs").over(Window.partitionBy(log2_bucket)) <= arcs_per_block
    )
    bands = arc_counts.select(
        "bound",
        F.when(fits_in_block, -log2_bucket).otherwise(F.col("bound")).alias("band"),
        F.ceil(F.col("arcs") / arcs_per_block).alias("parts"),
    )
    block = F.xxhash64("band", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    return state.join(materialize(bands), "bound").select(
        "node", "bound", block, "stale"
    )


def _compute_lowered_bounds(send: SendFn, assignments: DataFrame) -> DataFrame:
    """Recompute blocks with a stale node and return each changed ``node``'s ``lowered`` bound."""
    active = assignments.join(
        assignments.filter("stale").select("block").distinct(), "block"
    ).drop("stale")
    neighbours = assignments.drop("stale").toDF("node", "other_bound", "other_block")
    local_neighbour = F.when(
        F.col("other_block") == F.col("block"), F.col("node")
    ).alias("fellow")
    # Neighbours in other blocks are aggregated to a count per bound, so a hub needs few rows.
    neighbourhoods = (
        send(active)
        .join(neighbours, "node")
        .groupBy(
            "block",
            "sender",
            "bound",
            local_neighbour,
            F.least("other_bound", "bound").alias("level"),
        )
        .count()
    )
    schema = assignments.select(
        "node", F.col("bound").alias("lowered")
    ).schema.toNullable()
    return neighbourhoods.groupBy("block").applyInArrow(_converge_block, schema)


def _converge_block(block: pa.Table) -> pa.Table:
    """Lower the bounds within one block until they converge, treating external bounds as fixed."""
    members = pc.unique(block["sender"])
    owner = pc.index_in(block["sender"], members).to_numpy()
    neighbour_idx = pc.index_in(block["fellow"], members).fill_null(-1).to_numpy()
    fixed_level = block["level"].to_numpy()
    count = block["count"].to_numpy()
    initial_bounds = np.empty(len(members), dtype=np.int64)
    initial_bounds[owner] = block["bound"].to_numpy()
    bounds = initial_bounds.copy()
    while True:
        level = np.where(neighbour_idx >= 0, bounds[neighbour_idx], fixed_level)
        needs_update = np.bincount(owner, count * (level >= bounds[owner])) < bounds
        if not needs_update.any():
            return pa.table({"node": members, "lowered": bounds}).filter(
                bounds < initial_bounds
            )
        rows = np.flatnonzero(needs_update[owner])
        bounds[needs_update] = _compute_h_indexes(owner[rows], level[rows], count[rows])


def _compute_h_indexes(
    owner: np.ndarray, level: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Return each owner's h-index, in ascending owner order.

    The h-index is the largest k for which k neighbours have a level of at least k.
    """
    order = np.lexsort((-level, owner))
    level, count = level[order], count[order]
    _, starts, lengths = np.unique(owner[order], return_index=True, return_counts=True)
    running_total = np.cumsum(count)
    count_at_or_above = running_total - np.repeat(
        running_total[starts] - count[starts], lengths
    )
    return np.maximum.reduceat(np.minimum(level, count_at_or_above), starts)
