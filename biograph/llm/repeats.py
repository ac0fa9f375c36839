"""Exact substring deduplication using sharded suffix arrays.

The suffix array of a large corpus does not fit on one machine, so the byte windows are partitioned
such that identical windows land in the same shard. A window's *anchor* is its minimizer: the
smallest hash among its substrings of a fixed shorter length. Identical windows have the same anchor
and adjacent windows usually do too, so each text splits into short *passages* with one anchor each.

1. A passage with a unique anchor cannot contain a duplicate and is never extracted.
2. Identical passages are deduplicated into one *variant* with a copy count.
3. A hot anchor, with too many variants for one shard, is re-split using longer anchors. The longest
   anchor is the whole window, so the recursion always terminates.
4. Each shard of variants is searched for duplicate windows using its Burrows-Wheeler transform.

Anchors only determine partitioning. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.arrays import (
    Batches,
    RollingHash,
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    rebatch_by_key,
)
from biograph.llm.suffix_array import count_windows
from biograph.llm.tables import KEY_FIELD, select_keyed_bytes, store
from biograph.storage.scratch import materialize_with_cleanup, release

ANCHOR_BYTES = 1 << 20

_SHARD_BYTES = 1 << 17
_MAX_WINDOWS = 512
_LOCATION_SCHEMA = f"{KEY_FIELD}, start int, length int, anchor long, seen int"
_PASSAGE_SCHEMA = f"{KEY_FIELD}, start int, anchor long, copies long, text binary"
_SPAN_SCHEMA = f"{KEY_FIELD}, start long, end long"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in
    the input, in the same text or another. All occurrences are removed, so duplicate rows end up
    empty unless they are shorter than ``min_bytes``. Matches may overlap but never cross document
    boundaries. ``spans`` are the maximal removed byte ranges (``start``, ``end``) in the UTF-8
    text; they may split a character, so ``kept`` is binary. No task receives more than
    ``anchor_bytes`` bytes for a single anchor.
    """
    texts = select_keyed_bytes(documents)
    spans = materialize_with_cleanup(
        _find_spans_per_text, texts, min_bytes, anchor_bytes
    )
    return texts.join(spans, "key", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_spans_per_text(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the ``key`` of each text with duplicate substrings and the ``spans`` covering them."""
    initial_length, *longer_lengths = sorted(
        {window - window * numerator // 24 for numerator in (16, 8, 2, 0)}
    )
    locate = partial(_locate_passages, window, initial_length)
    locations = store(texts.mapInArrow(locate, _LOCATION_SCHEMA))
    duplicate_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") > 1)
    )
    candidate_locations = (
        locations.join(duplicate_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length", "anchor"))).alias(
                "places"
            )
        )
    )
    passages = _materialize_passages(
        texts.join(candidate_locations, "key").mapInArrow(
            _extract_passages, _PASSAGE_SCHEMA
        )
    )
    release(locations)
    spans = _find_duplicate_spans(passages, window, longer_lengths, anchor_bytes)
    return store(
        spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )


def _materialize_passages(passages: DataFrame) -> DataFrame:
    variant_key = F.struct(
        F.col("anchor").alias("id"), F.xxhash64("text").alias("text_hash")
    )
    return store(passages.withColumn("variant", variant_key).drop("anchor"))


def _find_duplicate_spans(
    passages: DataFrame, window: int, anchor_lengths: Sequence[int], anchor_bytes: int
) -> DataFrame:
    """Find duplicates among the passages, as ``start`` and ``end`` offsets in each ``key``'s text."""
    anchor = F.col("variant.id")
    text_hash = F.col("variant.text_hash")
    variants = store(
        passages.groupBy(
            anchor.alias("anchor"), text_hash.alias("text_hash"), "text"
        ).agg(F.sum("copies").alias("copies"), F.length("text").alias("length"))
    )
    variant_key = F.struct(F.col("anchor").alias("id"), "text_hash").alias("key")
    anchor_sizes = variants.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    hot_anchors = store(
        anchor_sizes.filter(F.col("bytes") > anchor_bytes).select("anchor")
    )
    regular_variants = all_variants = variants.select(
        variant_key, "anchor", "copies", "text"
    )
    hot_anchor_spans = None
    if anchor_lengths and not hot_anchors.isEmpty():
        regular_variants = all_variants.join(hot_anchors, "anchor", "left_anti")
        resplit = partial(_resplit_passages, window, anchor_lengths[0])
        subpassages = all_variants.join(hot_anchors, "anchor", "left_semi").mapInArrow(
            resplit, _PASSAGE_SCHEMA
        )
        hot_anchor_spans = _find_duplicate_spans(
            _materialize_passages(subpassages), window, anchor_lengths[1:], anchor_bytes
        )

    shards = regular_variants.repartition("anchor").sortWithinPartitions("anchor")
    variant_spans = shards.mapInArrow(partial(_search_shards, window), _SPAN_SCHEMA)
    variant_spans = store(
        variant_spans
        if hot_anchor_spans is None
        else variant_spans.union(hot_anchor_spans)
    )
    release(variants, hot_anchors)
    return passages.join(variant_spans.toDF("variant", "from", "to"), "variant").select(
        "key",
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("start") + F.col("to")).alias("end"),
    )


def _compute_passage_locations(
    texts: pa.Array, window: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Return each passage's ``owner`` (row index), ``start``, ``length``, ``anchor`` and ``seen``.

    ``seen`` is the anchor's occurrence count in these texts, capped at 2. It is needed for periodic
    text, where an anchor can repeat within a single passage.
    """
    data, offsets = flatten_binary_array(texts)
    data = np.concatenate((data, np.zeros(window, np.uint8)))
    hashes = RollingHash(data)(slice(None, -anchor_length), slice(anchor_length, None))
    minimizers = _sliding_minimum(hashes, window - anchor_length + 1)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])

    is_boundary = np.concatenate(([True], minimizers[1:] != minimizers[:-1]))
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    split_counts = -(-np.diff(boundaries) // _MAX_WINDOWS)
    starts = np.repeat(boundaries[:-1], split_counts) + _MAX_WINDOWS * concat_ranges(
        np.zeros_like(split_counts), split_counts
    )
    window_counts = np.diff(starts, append=offsets[-1])
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < start_limits[row_indices]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    row_indices = row_indices[in_bounds]

    anchors = minimizers[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    anchor_counts = np.searchsorted(
        candidate_hashes, anchors, side="right"
    ) - np.searchsorted(candidate_hashes, anchors)
    return {
        "owner": row_indices,
        "start": (starts - offsets[row_indices]).astype(np.int32),
        "length": (window_counts + window - 1).astype(np.int32),
        "anchor": anchors.view(np.int64),
        "seen": np.minimum(anchor_counts, 2).astype(np.int32),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _locate_passages(window: int, anchor_length: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _SHARD_BYTES):
        locations = _compute_passage_locations(batch["text"], window, anchor_length)
        yield pa.record_batch(
            {"key": batch["key"].take(locations.pop("owner")), **locations}
        )


def _build_passage_batch(
    batch: pa.RecordBatch, locations: dict, copy_counts: np.ndarray
) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(batch["text"])
    row_indices = locations["owner"]
    lengths = locations["length"]
    byte_indices = concat_ranges(offsets[row_indices] + locations["start"], lengths)
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "start": locations["start"],
            "anchor": locations["anchor"],
            "copies": copy_counts[row_indices],
            "text": to_binary_array(data[byte_indices], lengths_to_offsets(lengths)),
        }
    )


def _unnest(lists: pa.ListArray) -> dict[str, np.ndarray]:
    """Flatten lists of structs into one array per field, plus the parent list index ``owner``."""
    structs = lists.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
    return fields | {
        "owner": np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    }


def _extract_passages(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _SHARD_BYTES):
        yield _build_passage_batch(
            batch, _unnest(batch["places"]), np.ones(len(batch), np.int64)
        )


def _resplit_passages(window: int, anchor_length: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _SHARD_BYTES):
        locations = _compute_passage_locations(batch["text"], window, anchor_length)
        yield _build_passage_batch(batch, locations, batch["copies"].to_numpy())


def _search_shards(window: int, batches: Batches) -> Batches:
    """Yield the spans of each variant that are covered by duplicate windows."""
    for shard in rebatch_by_key(rebatch_by_size(batches, _SHARD_BYTES), "anchor"):
        data, offsets = flatten_binary_array(shard["text"])
        # Weight each window by its variant's copy count, or 0 if it crosses into the next variant.
        run_lengths = np.full((len(shard), 2), window - 1)
        run_lengths[:, 0] = np.diff(offsets) - window + 1
        weights = np.repeat(
            np.outer(shard["copies"].to_numpy(), [1.0, 0.0]), run_lengths.ravel()
        )
        is_duplicate = (count_windows(data, weights, window) > 1) & (weights > 0)
        positions = np.flatnonzero(is_duplicate)
        row_indices = np.repeat(np.arange(len(shard)), np.diff(offsets))[positions]
        row_indices, starts, ends = _merge_spans(row_indices, positions, positions + 1)
        yield pa.record_batch(
            {
                "key": shard["key"].take(row_indices),
                "start": starts - offsets[row_indices],
                "end": ends - offsets[row_indices] + window - 1,
            }
        )


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Spans must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    return (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        data, offsets = flatten_binary_array(batch["text"])
        spans = _unnest(batch["spans"])
        sort_order = np.lexsort((spans["start"], spans["owner"]))
        row_indices = spans["owner"][sort_order]
        absolute_bounds = (
            spans[field][sort_order] + offsets[row_indices]
            for field in ("start", "end")
        )
        row_indices, starts, ends = _merge_spans(row_indices, *absolute_bounds)
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        span_counts = np.bincount(row_indices, minlength=len(batch))
        cumulative_removed = lengths_to_offsets(ends - starts)[
            lengths_to_offsets(span_counts)
        ]
        relative_bounds = [starts - offsets[row_indices], ends - offsets[row_indices]]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("id"),
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(
                    pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
                    span_counts,
                ),
                "kept": to_binary_array(data[keep_mask], offsets - cumulative_removed),
            }
        )
