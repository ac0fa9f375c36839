import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from biograph.llm import jobs, packing
from biograph.llm.packing import assemble_sequences, tokenize_and_chunk, pack_best_fit
from biograph.llm.tokens import load_tokenizer, resolve_tokenizer_path
from biograph.session import create_literal_df
from tests.llm.support import make_edge_case_rows, create_documents_df, read_rows
from tests.support.compare import assert_rows_equal

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(rows, capacity):
    tokenizer = load_tokenizer(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def create_pieces_df(spark, lengths):
    return create_literal_df(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECES_SCHEMA
    )


def test_job_packs_every_piece_with_correct_checksum(spark, data_dir):
    root = str(data_dir / "sf0.001")
    expected_pieces = list(
        reference_pieces(read_rows(root, "documents", "doc_id", "text"), 2048)
    )
    packed_df = jobs.packed_pieces(spark, root)
    expected_rows = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_pieces
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected_rows)
    reference_count = best_fit_decreasing([piece[3] for piece in expected_pieces], 2048)
    assert (
        validate_and_count_sequences(packed_df.collect(), 2048) <= reference_count + 1
    )


def test_edge_case_documents_round_trip(spark):
    rows = [*make_edge_case_rows(), (1, "a " * 255), (2, "a " * 256)]
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        256,
    )
    packed_df = pack_best_fit(pieces_df, 256)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_pieces(rows, 256)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(packed_df.collect(), 256) == len(sequences)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_skewed_lengths_pack_in_few_passes_and_approximate_sequential_best_fit(
    spark, monkeypatch
):
    rng = random.Random(3)
    pass_calls = []
    original_run_pass = packing._run_pass
    monkeypatch.setattr(
        packing,
        "_run_pass",
        lambda *args: pass_calls.append(1) or original_run_pass(*args),
    )
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(8000)]
    lengths += [1] * 8000 + [700] * 3000
    packed_rows = pack_best_fit(create_pieces_df(spark, lengths)).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(len(lengths)))
    assert validate_and_count_sequences(
        packed_rows, 2048
    ) <= 1.005 * best_fit_decreasing(lengths, 2048)
    assert len(pass_calls) <= 14


def test_assigns_pieces_by_best_fit_and_preserves_extra_columns(spark):
    pieces_df = create_pieces_df(spark, [8, 7, 6, 4, 3, 2])
    pieces_df = pieces_df.selectExpr(
        "*", "1 AS row_id", "2 AS `a.b`", "3 AS size", "'x' AS offset"
    )
    packed_rows = pack_best_fit(pieces_df, 10).collect()
    sequence_ids = {row.length: row.sequence_id for row in packed_rows}
    assert [sequence_ids[8], sequence_ids[7], sequence_ids[6]] == [
        sequence_ids[2],
        sequence_ids[3],
        sequence_ids[4],
    ]
    assert {row[3:6] for row in packed_rows} == {(1, 2, 3)}
    assert validate_and_count_sequences(packed_rows, 10) == 3


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = create_pieces_df(spark, [6, 4, 3] * 20)
    assert_rows_equal(
        pack_best_fit(pieces_df.repartition(5), 10),
        pack_best_fit(pieces_df, 10).collect(),
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(create_pieces_df(spark, [5, length]), 10)


def test_handles_empty_input(spark):
    pieces_df = tokenize_and_chunk(
        create_documents_df(spark, []), resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    )
    assert pack_best_fit(pieces_df).count() == 0
