"""Best-fit bin packing of tokenized documents into training sequences.

Packing is bulk-synchronous. Each pass processes all unassigned chunks at once:

1. Open new sequences, using a lower bound on the number needed.
2. Range-sort the chunks together with the gaps (each sequence's free space), largest first.
3. Sweep the sorted rows. A chunk's best fit is the last gap before it: the smallest that fits.
4. Resolve conflicts by rank: among chunks with the same best fit, the first takes it, the second
   takes the next free gap, and so on.
5. Update the gaps. Chunks that remain unassigned carry over to the next pass.

A gap that fits the largest unassigned chunk several times is split into that many slots, so the
number of passes depends on the spread of chunk lengths and very little on the number of chunks.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from biograph.llm.tables import select_document_bytes, store
from biograph.llm.tokens import make_text_encoder
from biograph.operators.ranking import add_running_total
from biograph.session import create_literal_df
from biograph.storage.scratch import materialize_with_cleanup


class _PassPlan(NamedTuple):
    """Parameters for one packing pass, derived from all unassigned chunks and open gaps."""

    smallest: int
    largest: int
    new_sequences: int
    most_offers: int


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into ``capacity``-token chunks.

    Only a document's last chunk may be shorter. A null or empty text yields one chunk containing
    just the EOS token. Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian uint32 token ids).
    """
    encode = make_text_encoder(documents, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            data, offsets = flatten_binary_array(encode(batch["text"]))
            token_ids = np.insert(data.view("<u4"), offsets[1:] // 4, eos_token_id)
            token_counts = np.diff(offsets) // 4 + 1
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, 4 * lengths_to_offsets(lengths)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_document_bytes(documents).mapInArrow(chunk_batches, schema)


def pack_best_fit(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other
    columns are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. Every row is
    assigned exactly once, including duplicates and rows with a null id. Ties are broken by a hash
    of ``doc_id`` and ``piece``, so the layout is independent of the input partitioning.
    """
    row_struct = F.struct(
        *(F.col(f"`{name}`") for name in chunks.drop("sequence_id", "offset").columns)
    )
    indexed_rows = store(
        chunks.select(
            F.monotonically_increasing_id().alias("row_id"), row_struct.alias("row")
        )
    )
    waiting = indexed_rows.select(
        "row_id",
        F.xxhash64("row.doc_id", "row.piece").alias("tie"),
        F.col("row.length").cast("long").alias("size"),
    )
    spark = chunks.sparkSession
    sequences = create_literal_df(spark, [], "sequence_id long, size long")
    num_sequences = 0
    assignments = create_literal_df(
        spark, [], "row_id long, sequence_id long, offset long"
    )
    while plan := _plan_pass(waiting, sequences, capacity):
        new_sequences = spark.range(
            num_sequences, num_sequences + plan.new_sequences
        ).select("id", F.lit(0))
        num_sequences += plan.new_sequences
        state = materialize_with_cleanup(
            _run_pass, waiting, sequences.union(new_sequences), plan, capacity
        )
        assignments = assignments.union(state.select(*assignments.columns).dropna())
        waiting = state.filter(F.col("sequence_id").isNull()).select(*waiting.columns)
        sequences = state.filter(F.col("row_id").isNull()).select(*sequences.columns)
    return indexed_rows.join(assignments, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into training rows: ``sequence_id``, ``ids``, ``doc_ids``, ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _plan_pass(
    waiting: DataFrame, sequences: DataFrame, capacity: int
) -> _PassPlan | None:
    """Plan the next pass from chunk and gap size histograms. Return ``None`` if no chunks remain."""
    size_or_zero = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(
        0
    )
    sizes = waiting.select(F.lit(0).alias("kind"), size_or_zero.alias("size"))
    sizes = sizes.union(sequences.select(F.lit(1), capacity - F.col("size")))
    histograms = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        histograms[kind, capacity - size] = count
    chunk_counts, gap_counts = histograms
    if chunk_counts[-1]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    if not chunk_counts.any():
        return None

    sizes_desc = np.arange(capacity, -1, -1)
    max_size, min_size = sizes_desc[np.flatnonzero(chunk_counts)[[0, -1]]].tolist()
    chunks_per_sequence = capacity // max_size
    # The largest chunks that fit no existing gap need new sequences, chunks_per_sequence in each.
    slot_deficit = np.cumsum(
        chunk_counts - gap_counts * np.maximum(sizes_desc // max_size, 1)
    )
    num_new_sequences = math.ceil(
        slot_deficit[sizes_desc * (chunks_per_sequence + 1) > capacity].max()
        / chunks_per_sequence
    )
    if chunks_per_sequence > 1:
        # At any size cutoff, chunk tokens in excess of the usable gap space also need sequences.
        num_new_sequences = max(
            num_new_sequences,
            math.ceil(
                np.cumsum((chunk_counts - gap_counts) * sizes_desc).max() / capacity
            ),
        )
    num_new_sequences = max(num_new_sequences, 0)
    gap_counts[0] += num_new_sequences
    # Stop once there are enough slots for every chunk, since more would only slow down the sort.
    max_slots = 1
    while (
        max_slots < chunks_per_sequence
        and gap_counts @ np.minimum(sizes_desc // max_size, max_slots)
        < chunk_counts.sum()
    ):
        max_slots *= 2
    return _PassPlan(min_size, max_size, num_new_sequences, max_slots)


def _run_pass(
    waiting: DataFrame, sequences: DataFrame, plan: _PassPlan, capacity: int
) -> DataFrame:
    """Run one packing pass and return the chunks along with the sequences that are still open.

    Assigned chunks have a ``sequence_id`` and an ``offset``. Sequence rows have a null ``row_id``,
    and their ``size`` is the number of tokens they contain.
    """
    chunks_and_sequences = _match_pieces_to_gaps(
        waiting, sequences, plan, capacity
    ).unionByName(sequences, True)
    is_sequence = F.col("row_id").isNull()
    # Give each unmatched chunk its own partition key so that null does not become a hot key.
    sequence_window = Window.partitionBy(
        F.coalesce("sequence_id", -1 - F.col("row_id"))
    )
    sequence_window = sequence_window.orderBy(
        ~is_sequence, F.desc("size"), "tie", "row_id"
    )
    end_offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_size = F.sum("size").over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    updated = chunks_and_sequences.withColumns(
        {
            "offset": end_offset - F.col("size"),
            "size": F.when(is_sequence, total_size).otherwise(F.col("size")),
        }
    )
    return updated.filter(~is_sequence | (F.col("size") < capacity))


def _match_pieces_to_gaps(
    waiting: DataFrame, sequences: DataFrame, plan: _PassPlan, capacity: int
) -> DataFrame:
    """Give each unassigned chunk the ``sequence_id`` of the best-fit gap left by larger chunks.

    The sweep keeps a running total, +1 per slot and -1 per chunk, which ranks the free slots like
    a stack. A chunk that lowers the total from a given rank takes the slot that last raised it to
    that rank. Each rank is crossed at most twice per size, so its window partition stays small
    even when many chunks have the same size.
    """
    gap = capacity - F.col("size")
    num_slots = F.greatest(
        F.least(F.floor(gap / plan.largest), F.lit(plan.most_offers)), F.lit(1)
    )
    slots = sequences.filter(gap >= plan.smallest).select(
        F.explode(F.sequence(F.lit(1), num_slots)).alias("row_id"),
        F.col("sequence_id").alias("tie"),
        gap.alias("size"),
        F.lit(1).alias("step"),
    )
    sort_keys = [F.desc("size"), F.desc("step"), "tie", "row_id"]
    events = slots.unionByName(waiting.withColumn("step", F.lit(-1)))
    running_totals = add_running_total(events, [], sort_keys, F.col("step"), "free")
    rank = F.greatest("free", F.col("free") - F.col("step"))
    matched_sequence_id = F.lag("tie").over(
        Window.partitionBy(rank).orderBy(*sort_keys)
    )
    return (
        running_totals.withColumn("sequence_id", matched_sequence_id)
        .filter(F.col("step") < 0)
        .drop("step", "free")
    )
