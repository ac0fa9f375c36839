"""Shortest-path distances with no depth limit."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.blocks import Block, Blocks, Parcel, opened
from biograph.network.chains import Chains
from biograph.network.structure import Network
from biograph.storage.scratch import advance, materialize

_SUPERSTEPS_PER_CHECKPOINT = 4
# Nearness is this value minus the hop count, so that zero can represent an unreachable node.
_SOURCE_NEARNESS = 2**31 - 1


def find_nearest_sources(network: Network, sources: DataFrame) -> DataFrame:
    """Return each ``node`` with its nearest ``source`` and the distance to it in ``hops``.

    Ties go to the smallest source. Both columns are null for unreachable nodes.
    """
    distances = _compute_hops_from_nearest_source(network, sources)
    return network.nodes.join(distances, "node", "left").select(
        "node", "hops", "source"
    )


def _compute_hops_from_nearest_source(
    network: Network, sources: DataFrame
) -> DataFrame:
    """Compute the ``hops`` to each reachable ``node`` from its nearest ``source``.

    Chains are contracted into single edges first, so their length does not add iterations. Each
    iteration relaxes the edges of the frontier: the nodes whose distance has just improved.
    """
    sources = materialize(
        network.nodes.select("node").join(sources, "node", "left_semi")
    )
    chains = Chains(network, pinned=sources)
    sort_key = F.struct("hops", "source", "improved")

    def select_shortest(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("node")
            .agg(F.min(sort_key).alias("best"))
            .select("node", "best.*")
        )

    state = sources.selectExpr(
        "node", "0 AS hops", "node AS source", "true AS improved"
    )
    with chains.contracted().messaging() as send:
        while not (frontier := state.filter("improved")).isEmpty():
            candidates = send(frontier).withColumn(
                "hops", F.col("hops") + F.col("length")
            )
            previous = state.withColumn("improved", F.lit(False))
            state = advance(
                state,
                select_shortest(previous.union(candidates.select(previous.columns))),
            )
    endpoint_hops = state.withColumnsRenamed({"node": "end", "hops": "beyond"})
    interior_hops = chains.ways.join(endpoint_hops, "end").withColumn(
        "hops", F.col("hops") + F.col("beyond")
    )
    return state.union(select_shortest(interior_hops)).drop("improved")


def compute_hops_from_each_source(network: Network, sources: Sequence) -> DataFrame:
    """Return each ``node`` with an array of ``hops`` from each source, null where unreachable.

    Intended for a small number of sources. Chains are contracted first, then all searches run
    together as the columns of one matrix. Nodes unreachable from every source may be omitted.
    """
    source_nodes = network.nodes.filter(F.col("node").isin(*sources)).select("node")
    chains = Chains(network, source_nodes)
    with Blocks(chains.contracted(), "length") as blocks:
        messages = checkpoint = materialize(
            blocks.start(partial(_init_searches, sources))
        )
        while not messages.filter(F.col("changes") > 0).isEmpty():
            for _ in range(_SUPERSTEPS_PER_CHECKPOINT):
                messages = blocks.step(messages, _receive_nearness)
            messages = checkpoint = advance(checkpoint, messages)
        distances = advance(
            checkpoint, blocks.finish(messages, _build_hops_table, "hops array<int>")
        )
    # A source whose only chain is a cycle has no edges after contraction, so it is in no block.
    self_hops = F.array(*(F.when(F.col("node") == source, 0) for source in sources))
    isolated_sources = source_nodes.join(
        distances.filter(F.col("node").isin(*sources)), "node", "left_anti"
    )
    distances = distances.union(isolated_sources.select("node", self_hops))
    endpoint_hops = chains.ways.join(distances.toDF("end", "beyond"), "end")
    hops_via_endpoints = F.collect_list(
        F.transform("beyond", lambda end_hops: end_hops + F.col("hops"))
    )
    min_hops = F.zip_with(
        hops_via_endpoints[0], hops_via_endpoints[1], lambda x, y: F.least(x, y)
    )
    return distances.union(endpoint_hops.groupBy("node").agg(min_hops))


def _init_searches(sources: Sequence, block: Block) -> Iterator[Parcel]:
    source_rows = block.find(pa.array(sources, block.nodes.type))
    nearness = np.zeros((len(block.nodes), len(sources)), np.int32)
    nearness[source_rows[source_rows >= 0], source_rows >= 0] = _SOURCE_NEARNESS
    return _send_nearness(block, nearness, nearness)


def _receive_nearness(block: Block, mail: pa.Table) -> Iterator[Parcel]:
    (current,) = opened(mail, "nearness")
    received = block.receive(mail, merge=np.maximum, along=_decay_nearness).astype(
        np.int32
    )
    return _send_nearness(
        block, np.maximum(current, received), received * (received > current)
    )


def _send_nearness(
    block: Block, nearness: np.ndarray, updates: np.ndarray
) -> Iterator[Parcel]:
    yield block.keep("nearness", nearness, changes=np.count_nonzero(updates))
    yield from block.send(updates, merge=np.maximum, along=_decay_nearness)


def _decay_nearness(nearness: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.maximum(nearness - length, 0)


def _build_hops_table(block: Block, mail: pa.Table) -> pa.Table:
    (nearness,) = opened(mail, "nearness")
    values = pa.array(_SOURCE_NEARNESS - nearness.ravel(), mask=nearness.ravel() == 0)
    hops = pa.FixedSizeListArray.from_arrays(values, nearness.shape[1])
    return pa.table({"node": block.nodes, "hops": hops.cast(pa.list_(pa.int32()))})
