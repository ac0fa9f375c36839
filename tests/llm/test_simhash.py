import math
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
import xxhash

from biograph.llm import jobs
from biograph.llm.golay import compute_lsh_keys, find_nearby_codewords
from biograph.llm.simhash import (
    find_spanning_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from biograph.session import create_literal_df
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_rows_equal, get_executed_plan, settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def find_close_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_components(fingerprints, find_close_pairs(fingerprints))
    for (doc_id, _), doc_fp in zip(rows, fingerprints, strict=True):
        member_ids = [
            row[0]
            for row, other_fp in zip(rows, fingerprints, strict=True)
            if other_fp in components[doc_fp]
        ]
        yield doc_id, doc_fp, min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("words", range(7))
def test_shingles_span_long_words_and_whitespace_runs(words):
    for text in (
        generate_text(words, words).replace(" ", "\t" * 140_000),
        f"{'X' * 70_000} " * words,
    ):
        text += " " * 70_000
        assert fingerprint(text.encode(), 4) == to_signed_int64(
            reference_fingerprint(text)
        )


def test_fingerprint_peak_memory_is_below_input_size():
    text = generate_text("long", 10_000).encode() * 60
    tracemalloc.start()
    try:
        fingerprint(text, 4)
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()


def test_each_word_has_one_or_six_nearby_codewords():
    counts = (find_nearby_codewords(np.arange(2048)) >= 0).sum(axis=1)
    assert np.bincount(counts).tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


def test_fingerprints_within_hamming_distance_four_share_an_lsh_key():
    error_patterns = (
        bits for weight in range(5) for bits in combinations(range(64), weight)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in error_patterns], np.uint64
    )
    rng = np.random.default_rng(4)
    for mask_batch in np.array_split(error_masks.view(np.int64), 40):
        fingerprints = rng.integers(-(2**63), 2**63, len(mask_batch))
        lsh_results = (
            compute_lsh_keys(batch)
            for batch in (fingerprints, fingerprints ^ mask_batch)
        )
        composite_keys = np.sort(
            np.concatenate(
                [row_indices << 40 | keys for keys, row_indices in lsh_results]
            )
        )
        assert len(set(composite_keys[1:][np.diff(composite_keys) == 0] >> 40)) == len(
            mask_batch
        )


def test_unrelated_fingerprints_rarely_collide():
    keys, row_indices = compute_lsh_keys(
        np.random.default_rng(5).integers(-(2**63), 2**63, 20_000)
    )
    assert len(np.unique(row_indices << 40 | keys)) == len(keys) < 50 * 20_000
    assert len(keys) - len(np.unique(keys)) < 2.5e-5 * math.comb(20_000, 2)


def test_spanning_edges_connect_dense_cluster_without_emitting_all_pairs(spark):
    rng = random.Random(6)
    center = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), 1 + i % 4)) for i in range(900)
    )
    fingerprints = {to_signed_int64(center ^ mask) for mask in flip_masks} | {
        to_signed_int64(~center)
    }
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    edges = find_spanning_edges(fingerprints_df, block_rows=40).collect()
    close_pairs = find_close_pairs(fingerprints)
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, close_pairs
    )
    assert len(edges) < len(close_pairs) / 5


def test_job_matches_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.001")
    expected = brute_force(read_rows(root, "documents", "doc_id", "text"))
    expected = [(doc_id, f"{fp:016x}", *group) for doc_id, fp, *group in expected]
    assert_rows_equal(jobs.near_duplicates(spark, root), expected)


def test_edge_case_rows_match_brute_force(spark):
    text = generate_text("base", 900)
    rows = [
        *make_edge_case_rows(),
        (1, "One two"),
        (2, "one\x0btwo"),
        (3, "É"),
        (4, "é"),
        (5, "a\xa0b"),
    ]
    rows += [(10 + i, f"{text} {generate_text('tail', 6 * i)}") for i in range(12)]
    expected = [
        (doc_id, to_signed_int64(fp), *group)
        for doc_id, fp, *group in brute_force(rows)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = make_edge_case_rows()
    docs_df = create_documents_df(
        spark, [*rows, (None, rows[4][1]), (999, rows[3][1] + " more")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(rows) - {rows[1], rows[2]}
    )


def test_deduplicates_repeated_rows_with_broadcast_joins_disabled(spark):
    rows = [(i, generate_text(i, 30)) for i in range(200)]
    repeated_rows = [
        (None, generate_text("no id", 30)),
        (7, rows[7][1]),
        (300, rows[8][1]),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(
            create_documents_df(spark, rows + repeated_rows * 200)
        )
        assert_rows_equal(
            deduplicated_df.select("doc_id", "text"), [*rows, repeated_rows[0]]
        )


def test_documents_and_duplicate_list_are_each_shuffled_once(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [(i, generate_text(i % 90, 30)) for i in range(100)])
    )
    join_plan, window_plan = get_executed_plan(deduplicated_df).split("Window", 1)
    assert join_plan.count("Exchange hashpartitioning") == 2
    assert "EmptyRelation" in window_plan
    assert_rows_equal(deduplicated_df.select("doc_id"), [(i,) for i in range(90)])


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="0 to 4"):
        find_near_duplicate_groups(create_documents_df(spark, []), max_distance=5)
