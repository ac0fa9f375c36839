import pytest

import corpus_pipeline
from biograph.llm.tables import store
from tests.llm.support import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    write_table,
)
from tests.support.compare import assert_rows_equal

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [(i, generate_text(i, 60)) for i in range(200)]
# The insults and the password are synthetic test data.
TOXIC_ROWS = [
    (i, f"{generate_text(i, 60)} {('idiot', 'loser')[i % 2]}") for i in range(200, 240)
]
COPY = (300, CLEAN_ROWS[0][1].upper())
LEAK = (301, f"{generate_text(301, 50)} {BENCHMARK_ITEM}")
SECRET, HIDDEN = (
    (302, f"{generate_text(302, 50)} password={v}") for v in ("made-up-1", "[REDACTED]")
)
ROWS = [*CLEAN_ROWS, *TOXIC_ROWS, COPY, LEAK, SECRET, *make_edge_case_rows()]
EXPECTED_ROWS = {*CLEAN_ROWS, HIDDEN, *make_edge_case_rows()} - {
    (901, ""),
    (902, " \t\n"),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_table(
        corpus_dir, "documents", doc_id=[r[0] for r in ROWS], text=[r[1] for r in ROWS]
    )
    write_table(
        corpus_dir,
        "labels",
        doc_id=range(240),
        toxic=[0] * len(CLEAN_ROWS) + [1] * len(TOXIC_ROWS),
    )
    return write_table(corpus_dir, "benchmark", item_id=[1], text=[BENCHMARK_ITEM])


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, root):
    docs_df = create_documents_df(spark, ROWS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected_dtypes = docs_df.dtypes
    expected_count = len(ROWS)
    for (_, stage), num_dropped in zip(
        corpus_pipeline.STAGES[:-1], [len(TOXIC_ROWS), 4, 1, 0], strict=True
    ):
        docs_df = store(stage(spark, docs_df, root))
        expected_count = expected_count - num_dropped
        assert (docs_df.dtypes, docs_df.count()) == (expected_dtypes, expected_count)
    expected = [(doc_id, text, text and len(text)) for doc_id, text in EXPECTED_ROWS]
    assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected)


def test_run_packs_remaining_documents(spark, root):
    first_pieces_df = corpus_pipeline.run(spark, root).filter("piece = 0")
    assert_rows_equal(
        first_pieces_df.select("doc_id"), [row[:1] for row in EXPECTED_ROWS]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, root, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_documents_df(spark, []), root
        ).collect()
        == []
    )
