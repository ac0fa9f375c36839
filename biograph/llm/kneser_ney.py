"""A byte-level interpolated modified Kneser-Ney language model, stored as a partitioned table.

Bytes need no tokenizer and work for any script, and up to seven of them pack losslessly into a
bigint. An n-gram is encoded little-endian (oldest byte lowest), below a sentinel bit that marks its
length. Shifting right by one byte therefore gives its backoff n-gram, and the empty n-gram is 1.

Estimation follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Each n-gram gets a single weight: its log-probability gain over backing off, plus
its log backoff weight as a context. The log-probability of a text is the sum of the weights of its
n-grams that appear in the model, so scoring takes a single join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.arrays import (
    Batches,
    lengths_to_offsets,
    iter_slice_bounds,
    rebatch_by_size,
)
from biograph.llm.tables import store, text_bytes
from biograph.operators.unions import union_all
from biograph.storage.scratch import release

BLOCK_BYTES = 1 << 25

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = b"\xff", b"\xfe"
_NUM_PREDICTED_SYMBOLS = 255
_NO_GRAM, _EMPTY_GRAM = 0, 1
# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_COUNT_BATCH_BYTES = 1 << 22


def fit_kneser_ney(documents: DataFrame, order: int) -> DataFrame:
    """Fit the model on all given texts and return each ``gram`` with its ``weight`` in nats.

    Empty input yields a uniform distribution over bytes.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")
    counts = store(_compute_adjusted_counts(documents, order))
    discounts = F.lit(_estimate_discounts(counts, order))
    discount = discounts[F.col("length") - 1][F.least("seen", F.lit(3)).cast("int") - 1]
    # No hot keys: a context has at most 255 continuations, and an n-gram at most 255 extensions.
    context_window = Window.partitionBy("context")
    context_total = F.sum("seen").over(context_window)
    discounted_probs = store(
        counts.withColumn("context", _drop_last_byte()).withColumns(
            {
                "own": (F.col("seen") - discount) / context_total,
                "backoff": F.sum(discount).over(context_window) / context_total,
            }
        )
    )

    uniform_prob = 1 / _NUM_PREDICTED_SYMBOLS
    single_row = documents.sparkSession.range(1, numPartitions=1)
    contexts = discounted_probs.groupBy("context").agg(F.log(F.max("backoff")))
    contexts = contexts.union(
        single_row.select(_ngram_literal(_EMPTY_GRAM), F.lit(math.log(uniform_prob)))
    )
    contexts = contexts.toDF("gram", "weight")
    # A text has one more window than predictions, so its first window cancels the extra
    # empty-context weight.
    empty_context = contexts.filter(F.col("gram") == _EMPTY_GRAM)
    weight_parts = [
        contexts,
        empty_context.select(_ngram_literal(_initial_window(order)), -F.col("weight")),
    ]
    backoff_prob = F.col("backoff") * F.col("lower")
    levels = [
        discounted_probs.filter(F.col("length") == 1).withColumn(
            "lower", F.lit(uniform_prob)
        )
    ]
    for length in range(2, order + 1):
        lower_order = (
            levels[-1]
            .select("gram", F.col("own") + backoff_prob)
            .toDF("suffix", "lower")
        )
        ngrams = discounted_probs.filter(F.col("length") == length)
        levels.append(
            ngrams.withColumn("suffix", F.shiftright("gram", 8)).join(
                lower_order, "suffix"
            )
        )
    weight_parts += [
        ngrams.select("gram", F.log1p(F.col("own") / backoff_prob)) for ngrams in levels
    ]
    weights = union_all(part.toDF("gram", "weight") for part in weight_parts)
    model = store(weights.groupBy("gram").agg(F.sum("weight").alias("weight")))
    release(counts, discounted_probs)
    return model


def compute_cross_entropies(
    documents: DataFrame,
    metadata: Column,
    model: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``metadata`` (as ``about``), ``n_bytes`` and ``entropy`` in nats/symbol.

    A text's symbols are its bytes plus an end marker. Documents are hash-partitioned into blocks
    and compressed, since they dominate the shuffle size. Each block's distinct n-grams are joined
    with the model, and the matching weights are cogrouped with the block for scoring.
    """
    total_bytes = documents.agg(F.sum(F.length(text_bytes()) + order)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        model.sparkSession.sparkContext.defaultParallelism,
    )

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            (compressor.compress(text.as_py()) for text in texts), pa.binary()
        )

    compressed = documents.select(
        metadata.alias("about"), compress(text_bytes()).alias("text")
    )
    compressed = compressed.withColumn(
        "block", F.pmod(F.xxhash64("about", "text"), F.lit(num_blocks))
    )
    texts_by_block = compressed.groupBy("block")
    requests = texts_by_block.applyInArrow(
        lambda block: _request_ngrams(block, order), "asker long, gram long"
    )
    weights_by_block = requests.join(model, "gram").groupBy("asker")
    return texts_by_block.cogroup(weights_by_block).applyInArrow(
        lambda block, weights: _score_block(block, weights, order),
        f"about {compressed.schema['about'].dataType.simpleString()}, n_bytes long, entropy double",
    )


def _ngram_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _initial_window(order: int) -> int:
    return int.from_bytes(_START * order + b"\x01", "little")


def _drop_last_byte() -> Column:
    sentinel_bit = F.expr("shiftleft(1L, 8 * (length - 1))")
    return F.col("gram").bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _extract_windows(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-grams of the padded texts and each text's start offset."""
    padded = b"".join([*(_START * order + text + _END for text in texts), bytes(7)])
    offsets = lengths_to_offsets([order + len(text) + 1 for text in texts])
    ngrams = np.ndarray(offsets[-1], "<i8", padded, strides=(1,)) & (
        (1 << 8 * order) - 1
    )
    ngrams |= 1 << 8 * order
    ngrams[offsets[1:, None] - np.arange(1, order)] = _NO_GRAM
    return ngrams, offsets[:-1]


def _count_windows(order: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _COUNT_BATCH_BYTES):
        ngrams, _ = _extract_windows(batch["text"].to_pylist(), order)
        yield pa.record_batch(pc.value_counts(ngrams).flatten(), names=["gram", "seen"])


def _compute_adjusted_counts(documents: DataFrame, order: int) -> DataFrame:
    """Compute ``seen``: raw counts for the highest order, continuation counts for lower orders."""
    texts = documents.select(text_bytes().alias("text"))
    highest_order = store(
        texts.mapInArrow(partial(_count_windows, order), "gram long, seen long")
        .filter(~F.col("gram").isin(_NO_GRAM, _initial_window(order)))
        .groupBy("gram")
        .agg(F.lit(order).alias("length"), F.sum("seen").alias("seen"))
    )
    suffixes = F.array(
        *(F.shiftright("gram", 8 * num_dropped) for num_dropped in range(order - 1))
    )
    extensions = highest_order.select(
        F.posexplode(suffixes.cast("array<long>")).alias("dropped", "gram")
    )
    length = order - 1 - F.col("dropped")
    return highest_order.union(
        extensions.distinct().groupBy(F.shiftright("gram", 8), length).count()
    )


def _estimate_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    """Estimate the discounts for counts of 1, 2 and 3+ at each n-gram length."""
    counts_of_counts = np.zeros((order, 5))
    rare_ngrams = counts.filter(F.col("seen") <= 4)
    for length, count, num_ngrams in (
        rare_ngrams.groupBy("length", "seen").count().collect()
    ):
        counts_of_counts[length - 1, count] = num_ngrams

    def estimate(n: list[float]) -> list[float]:
        if all(n[1:]):
            ratio = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(discounts) > 0:
                return discounts
        return list(_FALLBACK_DISCOUNTS)

    return [estimate(row) for row in counts_of_counts.tolist()]


def _decompress_block(block: pa.Table) -> Iterator[list[bytes]]:
    decompressor = zstandard.ZstdDecompressor()
    texts = block["text"]
    for row_slice in iter_slice_bounds(texts):
        yield [decompressor.decompress(text) for text in texts[row_slice].to_pylist()]


def _request_ngrams(block: pa.Table, order: int) -> pa.Table:
    ngram_batches = [
        pc.unique(_extract_windows(texts, order)[0])
        for texts in _decompress_block(block)
    ]
    highest_order = pc.unique(pa.chunked_array(ngram_batches)).to_numpy()
    ngrams = pc.unique(
        np.concatenate(
            [highest_order >> 8 * num_dropped for num_dropped in range(order + 1)]
        )
    )
    return pa.table(
        {"asker": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams.sort()}
    )


def _score_block(block: pa.Table, weights: pa.Table, order: int) -> pa.Table:
    weights = weights.sort_by("gram")
    model_ngrams = weights["gram"].to_numpy()
    model_weights = weights["weight"].to_numpy()
    text_lengths, log_probs = [], []
    for texts in _decompress_block(block):
        ngrams, starts = _extract_windows(texts, order)
        encoded = pc.dictionary_encode(ngrams)
        sort_order = np.argsort(encoded.dictionary)
        distinct_ngrams = encoded.dictionary.to_numpy()[sort_order]
        weight_sums = np.zeros(len(sort_order))
        for num_dropped in range(order + 1):
            suffixes = distinct_ngrams >> 8 * num_dropped
            indices = np.searchsorted(model_ngrams, suffixes, side="right") - 1
            weight_sums[sort_order] += np.where(
                model_ngrams[indices] == suffixes, model_weights[indices], 0.0
            )
        text_lengths += map(len, texts)
        log_probs += np.add.reduceat(weight_sums[encoded.indices], starts).tolist()
    text_lengths = np.array(text_lengths, np.int64)
    entropies = -np.array(log_probs) / (text_lengths + 1)
    return pa.table(
        {"about": block["about"], "n_bytes": text_lengths, "entropy": entropies}
    )
