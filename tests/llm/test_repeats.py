import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from biograph.llm import jobs
from biograph.llm.repeats import remove_duplicate_substrings
from biograph.llm.suffix_array import build_lcp_array, build_suffix_array, count_windows
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_rows_equal


def brute_force(rows, window_length):
    texts = [(text or "").encode() for _, text in rows]
    windows_per_doc = [
        [text[i : i + window_length] for i in range(len(text) - window_length + 1)]
        for text in texts
    ]
    counts = Counter(window for windows in windows_per_doc for window in windows)
    for (doc_id, _), text, windows in zip(rows, texts, windows_per_doc, strict=True):
        duplicate_mask = bytearray(len(text))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                duplicate_mask[i : i + window_length] = b"x" * window_length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window_length, **options):
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), window_length, **options
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, window_length))


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols), len(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [
        0,
        *(min(len(commonprefix(pair)), limit) for pair in pairwise(suffixes)),
    ]
    assert (
        build_lcp_array(np.array(symbols)[suffix_array - 1], limit).tolist() == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=9), st.integers(1, 40)), min_size=1
    )
)
def test_window_counts_on_periodic_bytes(segments):
    data = b"".join(pattern * repetitions for pattern, repetitions in segments)
    windows = [data[i : i + 50] for i in range(len(data))]
    counts = Counter(windows)
    actual = count_windows(np.frombuffer(data, np.uint8), np.ones(len(data)), 50)
    assert actual.tolist() == [counts[window] for window in windows]


def test_job_matches_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.001")
    deduplicated_rows = brute_force(read_rows(root, "documents", "doc_id", "text"), 200)
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicated_rows
    ]
    assert any(0 < num_removed < size for _, size, num_removed, _, _ in expected)
    assert_rows_equal(jobs.repeated_bytes(spark, root), expected)


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    exact_text, short_text, split_text = (generate_text(seed, 90) for seed in "abc")
    texts = [
        *(
            f"{delimiter}{exact_text[:200]}{delimiter}{short_text[:199]}{delimiter}"
            for delimiter in "12"
        ),
        *(split_text[:150], split_text[150:300], split_text[:300]),
        *("x" * 200, "y" * 201, "z" * 5000, "abc" * 67 + "ab", "tiny", "tiny"),
        *(exact_text[200:400] + letter for letter in "éè"),
        f"{short_text[250:460]}-{short_text[250:460]}",
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


def test_splitting_skewed_anchors_preserves_results(spark):
    line = generate_text("line", 25)
    passage = generate_text("passage", 60)
    texts = [
        f"{generate_text(i, 25)} {line} {generate_text(i % 50, 12)} {passage} {i}"
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 70)), 200, anchor_bytes=1500
    )


@pytest.mark.parametrize("length", [1, 11])
def test_short_windows_on_random_text(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(30)]
    assert_matches_brute_force(spark, list(enumerate([*texts, "c"])), length)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
