"""PageRank and random walk with restart."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.network.blocks import Block, Blocks, Parcel, opened
from biograph.network.structure import Network
from biograph.operators.ranking import add_row_number
from biograph.operators.unions import union_all
from biograph.storage.scratch import advance, materialize

_ITERATIONS_PER_CHECKPOINT = 5
_SUPERSTEPS_PER_CHECKPOINT = 12
_TOPICS_PER_MATRIX = 8


def pagerank(
    network: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``pagerank`` after a fixed iteration count."""
    uniform_rank = 1 / max(network.nodes.count(), 1)
    contribution = (F.col("pagerank") / F.col("degree")).alias("share")
    new_rank = ((1 - damping) * uniform_rank + damping * F.sum("share")).alias(
        "pagerank"
    )
    with network.messaging() as send:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            # Each neighbour sends one message, so counting them gives the degree without a join.
            received = send(ranks.select("node", contribution)).groupBy("node")
            return received.agg(F.count("*").alias("degree"), new_rank)

        return _iterate_with_checkpoints(
            update_ranks,
            network.nodes.withColumn("pagerank", F.lit(uniform_rank)),
            iterations,
        )


def random_walk_with_restart(
    network: Network, seeds: DataFrame, iterations: int = 10, restart: float = 0.5
) -> DataFrame:
    """Propagate scores per ``topic`` from its distinct seed ``node`` values, by edge ``weight``.

    Returns ``topic``, ``node``, ``is_seed`` and ``score`` for the nodes that were reached. Seeds
    outside the network are ignored, and each topic's scores sum to 1.
    """
    seeds = materialize(
        seeds.join(network.nodes, "node", "left_semi").dropna(subset="topic")
    )
    seed_weights = seeds.groupBy("topic").agg((1 / F.count("*")).alias("share"))
    topics = materialize(add_row_number(seed_weights, [], ["topic"], "number"))
    seeds, num_topics = seeds.join(topics, "topic").drop("topic"), max(
        topics.count(), 1
    )
    with Blocks(network, "weight") as blocks:
        unit_messages = blocks.start(
            lambda block: block.send(np.ones((len(block.nodes), 1)))
        )
        strengths = materialize(blocks.step(unit_messages, _store_strengths))

        def score_topic_batch(first: int) -> DataFrame:
            """Score the batch of topics starting at ``first``, as the columns of one matrix."""
            numbers = range(first, min(first + _TOPICS_PER_MATRIX, num_topics + 1))
            batch_seeds = blocks.place(
                seeds.filter(F.col("number").between(first, numbers[-1]))
            )
            messages = checkpoint = blocks.step(
                batch_seeds, partial(_store_initial_scores, numbers)
            ).union(strengths)
            for iteration in range(iterations):
                messages = blocks.step(
                    messages, partial(_send_scores, restart, iteration)
                )
                if (iteration + 1) % _SUPERSTEPS_PER_CHECKPOINT == 0:
                    messages = checkpoint = advance(checkpoint, messages)
            build_table = partial(_build_scores_table, restart, iterations, first)
            schema = "number bigint, is_seed boolean, score double"
            return advance(checkpoint, blocks.finish(messages, build_table, schema))

        scores = union_all(
            [
                score_topic_batch(first)
                for first in range(1, num_topics + 1, _TOPICS_PER_MATRIX)
            ]
        )
    return scores.join(topics, "number").select("topic", "node", "is_seed", "score")


def _store_strengths(block: Block, mail: pa.Table) -> Iterator[Parcel]:
    yield block.keep("strengths", block.receive(mail))


def _store_initial_scores(
    numbers: range, block: Block, seeds: pa.Table
) -> Iterator[Parcel]:
    initial_scores = np.zeros((len(block.nodes), len(numbers)))
    topic_idx = seeds["number"].to_numpy() - numbers.start
    initial_scores[block.find(seeds["node"]), topic_idx] = seeds["share"].to_numpy()
    yield block.keep("start", initial_scores)


def _compute_scores(
    restart: float, done: int, block: Block, mail: pa.Table
) -> np.ndarray:
    (initial_scores,) = opened(mail, "start")
    return restart * initial_scores + block.receive(mail) if done else initial_scores


def _send_scores(
    restart: float, done: int, block: Block, mail: pa.Table
) -> Iterator[Parcel]:
    (initial_scores,), (strengths,) = opened(mail, "start"), opened(mail, "strengths")
    yield block.keep("start", initial_scores)
    yield block.keep("strengths", strengths)
    yield from block.send(
        (1 - restart) * _compute_scores(restart, done, block, mail) / strengths
    )


def _build_scores_table(
    restart: float, done: int, first: int, block: Block, mail: pa.Table
) -> pa.Table:
    scores = _compute_scores(restart, done, block, mail)
    is_seed = opened(mail, "start")[0] > 0
    node_idx, topic_idx = np.nonzero(is_seed | (scores != 0))
    arrays = [
        block.nodes.take(node_idx),
        first + topic_idx,
        is_seed[node_idx, topic_idx],
        scores[node_idx, topic_idx],
    ]
    return pa.table(arrays, names=["node", "number", "is_seed", "score"])


def _iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically to truncate its lineage."""
    for completed in range(0, iterations, _ITERATIONS_PER_CHECKPOINT):
        next_state = state
        for _ in range(min(_ITERATIONS_PER_CHECKPOINT, iterations - completed)):
            next_state = step(next_state)
        state = advance(state, next_state) if completed else materialize(next_state)
    return state
