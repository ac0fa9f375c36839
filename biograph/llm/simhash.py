"""Near-duplicate detection using SimHash fingerprints and Golay-code LSH keys.

Fingerprints are deduplicated first. The distinct values are then self-joined on their LSH keys by
sorting, and the Hamming distance of each candidate pair is verified. Each task emits only a
spanning forest of its matches, so a large group never expands into all its pairs. Skewed keys are
split into blocks, and the block pairs are distributed across tasks.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.arrays import Batches, rebatch_by_key
from biograph.llm.golay import MAX_DISTANCE, compute_lsh_keys
from biograph.llm.tables import select_keyed_bytes, select_keyed_rows, store
from biograph.network.components import compute_component_labels
from biograph.operators.ranking import first_per_group
from biograph.session import get_shuffle_partitions
from biograph.storage.scratch import materialize_with_cleanup

BLOCK_ROWS = 4096

_SEED = 42
_CHUNK_BYTES = 1 << 16
_WHITESPACE_RE = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(bit_counts > num_shingles // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, which may
    be up to four. A connected component's id is its smallest ``doc_id``, or null if all are null.
    Texts with no words, including nulls, have fingerprint zero and are matched like any other.
    """
    members = materialize_with_cleanup(
        _label_components, documents, shingle_words, max_distance, block_rows
    )
    components = members.groupBy("label").agg(
        F.min("key.id").alias("component_id"), F.count("*").alias("component_size")
    )
    return members.join(store(components), "label").select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    A row with a null id is kept only if its group has no non-null id. Rows with the same id and
    text are deduplicated to one. Only those rows are ranked, so all other texts are shuffled once.
    """

    def find_duplicate_keys() -> DataFrame:
        members = _label_components(documents, shingle_words, max_distance, block_rows)
        keys = store(members.groupBy("label", "key").count())
        canonical_key = F.min_by("key", F.struct(F.col("key.id").isNull(), "key"))
        keys = keys.join(
            store(keys.groupBy("label").agg(canonical_key.alias("first"))), "label"
        )
        keys = keys.withColumn("stays", F.col("key") == F.col("first"))
        return keys.filter(~F.col("stays") | (F.col("count") > 1)).select(
            "key", "stays"
        )

    rows = select_keyed_rows(documents)
    duplicate_keys = materialize_with_cleanup(find_duplicate_keys)
    exact_duplicates = rows.join(
        store(duplicate_keys.filter("stays")), "key", "left_semi"
    )
    deduplicated = first_per_group(
        exact_duplicates, ["key"], [F.hash(F.col("row").cast("string"))]
    )
    # The number of duplicate keys grows with the corpus, so always use a sort-merge join.
    return (
        rows.join(duplicate_keys.hint("merge"), "key", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each group of near-duplicate ``fingerprint`` values.

    They give the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE} bits")
    # Repartition, since a scan sizes tasks by the fingerprints and their keys are about 100x larger.
    distinct = store(fingerprints.select("fingerprint").distinct())
    distinct = distinct.repartition(
        get_shuffle_partitions(distinct.sparkSession), "fingerprint"
    )
    keys = distinct.mapInArrow(_explode_lsh_keys, "key long, fingerprint long")
    num_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    skewed_keys = store(keys.groupBy("key").agg(num_blocks).filter(F.col("blocks") > 1))

    block_id = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    block_pair_key = F.xxhash64(
        "key", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    bucket = F.when(F.col("blocks").isNull(), F.col("key")).otherwise(block_pair_key)
    return (
        keys.join(skewed_keys, "key", "left")
        .withColumn("other", F.explode_outer(other_block_ids))
        .select(bucket.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_verify_candidates, max_distance), "a long, b long")
        .distinct()
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk, to avoid holding all its words in memory."""
    words, start = [], 0
    while start < len(text):
        whitespace = _WHITESPACE_RE.search(text, start + _CHUNK_BYTES)
        end = whitespace.end() if whitespace else len(text)
        if chunk_words := text[start:end].lower().split():
            words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
            yield map(
                b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
            )
        start = end
    if 0 < len(words) < shingle_words:
        yield [b" ".join(words)]


def _label_components(
    documents: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and connected component ``label``."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = store(
        select_keyed_bytes(documents).select(
            "key", simhash_udf("text").alias("fingerprint")
        )
    )
    labels = compute_component_labels(
        store(find_spanning_edges(fingerprints, max_distance, block_rows))
    )
    labelled = fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("label", F.coalesce("label", "fingerprint"))


def _explode_lsh_keys(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = compute_lsh_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    """Compare fingerprints within each bucket and link each to the minimum of its component."""
    for batch in rebatch_by_key(batches, "cell"):
        buckets = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        unique_values, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_values))
        bits = fingerprints.view(np.uint64)
        rows = np.arange(len(buckets))
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                break
            matched_rows = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            roots = _union_find(
                roots, nodes[matched_rows], nodes[matched_rows + offset]
            )
        has_parent = roots != np.arange(len(unique_values))
        yield pa.record_batch(
            {"a": unique_values[roots[has_parent]], "b": unique_values[has_parent]}
        )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given node pairs and return the root of each node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
