from biograph.graph import export
from biograph.graph.jobs import graph_bulk_export
from tests.support.compare import assert_rows_equal, sql_rows


def test_relationship_endpoint_ids_are_not_materialized_before_export(
    spark, example_root, monkeypatch
):
    materialized_cols = set()
    original_materialize = export.materialize
    monkeypatch.setattr(
        export,
        "materialize",
        lambda df: materialized_cols.update(df.columns) or original_materialize(df),
    )
    actual = graph_bulk_export(spark, example_root)
    assert_rows_equal(actual, sql_rows(example_root, "bulk_export_counts"))
    assert not materialized_cols & {export.START, export.END}
