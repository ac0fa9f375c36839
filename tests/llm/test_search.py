import math
import random

import duckdb
import pyarrow as pa
import pytest

from biograph.llm import jobs
from biograph.llm.search import top_k_search
from biograph.session import create_literal_df
from biograph.sql_definitions import get_definition_query
from tests.llm.support import read_rows, write_table
from tests.support.compare import assert_rows_equal

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force(queries, candidates, k):
    expected = []
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights, strict=True))
        ranked = sorted(
            (
                -sum(query_weights.get(t, 0) * w for t, w in zip(*vector, strict=True)),
                vec_id,
            )
            for vec_id, *vector in candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def test_job_matches_sql_definition_on_edge_case_vectors(spark, sample_root, tmp_path):
    rows = read_rows(sample_root, "embeddings", "vec_id", "embedding")
    edge_case_vectors = [
        None,
        [],
        [0.5],
        [0.1, None],
        [math.nan, 1],
        [math.inf],
        [0.0] * 64,
        [-1e-9] * 70,
    ]
    rows += [
        (1000 + 50 * i, vector)
        for i, vector in enumerate(edge_case_vectors + [rows[0][1]] * 8)
    ]
    ids, vectors = zip(*rows, (None, [1.0]), strict=True)
    vectors = pa.array(vectors, pa.list_(pa.float32()))
    root = write_table(
        tmp_path, "embeddings", vec_id=ids, embedding=vectors, score=ids, row=ids
    )
    duckdb.read_parquet(f"{root}/embeddings.parquet").create_view("embeddings")
    result_df = jobs.nearest_vectors(spark, root)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows_equal(
        result_df, duckdb.sql(get_definition_query("nearest_vectors")).fetchall()
    )


@pytest.mark.parametrize("block_postings", [150, 1 << 20])
def test_sparse_vectors_with_many_ties(spark, block_postings):
    rng = random.Random(1)
    rows = []
    for vec_id in rng.sample(range(-9000, 9000), 5000 if block_postings > 150 else 400):
        terms = rng.sample(range(60), rng.randint(0, 5))
        rows.append((vec_id, terms, [rng.randint(-2, 2) for _ in terms]))
    queries, candidates = rows[:60], rows + rows[:30]
    input_dfs = (
        create_literal_df(spark, input_rows, SPARSE_VECTOR_SCHEMA)
        for input_rows in (queries * 2, candidates)
    )
    assert_rows_equal(
        top_k_search(*input_dfs, 7, block_postings), brute_force(queries, candidates, 7)
    )


def test_handles_fewer_than_k_candidates_and_score_overflow(spark):
    rows = [
        (1, [0, 1], [2**40, 2**40]),
        (2, [0, 1], [2**40, 1 - 2**40]),
        (3, [0], [2**40]),
    ]
    vectors_df = create_literal_df(
        spark, [*rows, (4, [0], [None]), (5, None, None)], SPARSE_VECTOR_SCHEMA
    )
    result_df = top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    assert_rows_equal(result_df, [(1, 1, 3, 2**63 - 1), (1, 2, 2, 2**40)])


def test_handles_empty_queries_or_candidates(spark):
    vectors_df, empty_df = (
        create_literal_df(spark, rows, SPARSE_VECTOR_SCHEMA)
        for rows in ([(1, [0], [1])], [])
    )
    assert (
        top_k_search(vectors_df, empty_df, 3).count()
        == top_k_search(empty_df, vectors_df, 3).count()
        == 0
    )
