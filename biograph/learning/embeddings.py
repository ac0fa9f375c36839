"""Node embeddings computed by propagating random vectors over the network.

This is a random projection of each node's short random walk distribution (Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", 2019). It takes only a few passes
and does not require a model that fits on a single machine.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.blocks import Block, Blocks, Parcel, opened
from biograph.network.structure import Network
from biograph.storage.scratch import materialize

# One dimension for each bit of a node's hash.
EMBEDDING_DIM = 64

_ARCS_PER_BLOCK = 750_000
# Vectors are quantized to int16 for the shuffle. No component exceeds 1 / log(2), so this scale
# cannot overflow.
_FIXED_POINT_SCALE = 22_700

VectorFn = Callable[[Block, pa.Table], np.ndarray]


def embed_nodes(network: Network, iterations: int = 3) -> DataFrame:
    """Return each ``node`` with its ``degree`` and an L2-normalized ``embedding``.

    In each iteration a node sums its own normalized vector and those of its neighbours. Each vector
    is weighted by the inverse log degree of its node, so hubs contribute without dominating.
    """
    hashes = network.nodes.select("node", F.xxhash64("node").alias("hash"))
    with Blocks(network, arcs_per_block=_ARCS_PER_BLOCK) as blocks:
        messages, vector_fn = blocks.place(hashes), _random_sign_vectors
        for _ in range(iterations):
            messages, vector_fn = (
                blocks.step(messages, partial(_send_weighted_vectors, vector_fn)),
                _sums,
            )
        schema = "degree bigint, embedding array<float>"
        return materialize(
            blocks.finish(messages, partial(_build_embedding_table, vector_fn), schema)
        )


def _random_sign_vectors(block: Block, rows: pa.Table) -> np.ndarray:
    hashes = rows["hash"].to_numpy()[np.argsort(block.find(rows["node"]))]
    return 2.0 * (hashes[:, None] >> np.arange(EMBEDDING_DIM) & 1) - 1


def _sums(block: Block, mail: pa.Table) -> np.ndarray:
    return block.receive(mail) + opened(mail, "own")[0]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _send_weighted_vectors(
    vectors: VectorFn, block: Block, mail: pa.Table
) -> Iterator[Parcel]:
    weights = _FIXED_POINT_SCALE / np.log1p(block.degrees)[:, None]
    weighted_vectors = np.rint(_l2_normalize(vectors(block, mail)) * weights).astype(
        np.int16
    )
    yield block.keep("own", weighted_vectors)
    yield from block.send(weighted_vectors)


def _build_embedding_table(vectors: VectorFn, block: Block, mail: pa.Table) -> pa.Table:
    values = _l2_normalize(vectors(block, mail)).astype(np.float32).ravel()
    embedding = pa.FixedSizeListArray.from_arrays(values, EMBEDDING_DIM).cast(
        pa.list_(pa.float32())
    )
    return pa.table(
        {"node": block.nodes, "degree": block.degrees, "embedding": embedding}
    )
