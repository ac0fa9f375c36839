"""Merging batches incrementally must produce the same result as a full rebuild."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from biograph.datasets.interactions import GENE_PAIR
from biograph.feeds.readers import open_feeds
from biograph.incremental.deliveries import merge_curated_reports, upsert_gene_records
from biograph.incremental.releases import diff_curated_releases, diff_by_key
from biograph.session import create_literal_df
from biograph.sql_definitions import get_definition_query
from biograph.storage.keyed import KeyedTable
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows

OLD, NEW = date(2020, 1, 1), date(2024, 1, 1)


def make_gene_batch(spark, *records):
    df = create_literal_df(
        spark, records, "gene_id bigint, symbol string, modification_date date"
    )
    return df.withColumns({"description": F.lit("-"), "dbxrefs": F.lit("-")})


def test_upsert_keeps_latest_gene_record_regardless_of_arrival_order(spark, tmp_path):
    first_df = make_gene_batch(
        spark, (1, "A", OLD), (2, "B", NEW), (3, "C", None), (4, None, OLD)
    )
    second_df = make_gene_batch(
        spark, (2, "late", OLD), (3, "dated", OLD), (4, "Z", OLD), (5, "E", NEW)
    )
    for batch_id, batch_df in [(1, first_df), (2, second_df), (1, first_df)]:
        current_df = upsert_gene_records(batch_df, batch_id, str(tmp_path))
    expected = [(1, "A", "loaded"), (5, "E", "inserted")]
    expected += [(2, "B", "updated"), (3, "dated", "updated"), (4, "Z", "updated")]
    assert_rows_equal(current_df.select("gene_id", "symbol", "change"), expected)


def test_merge_matches_full_rebuild_and_replay_writes_no_rows(
    spark, rough_root, tmp_path
):
    reports_df = open_feeds(spark, rough_root).records("biogrid")
    for batch_id in (3, 1, 2, 1):
        batch_df = reports_df.filter(F.col("interaction_id") % 3 + 1 == batch_id)
        current_df = merge_curated_reports(batch_df, batch_id, str(tmp_path))
    edges_df = current_df.drop("first_delivery", "last_delivery")
    assert_matches_sql(
        edges_df, rough_root, get_definition_query("biogrid_target_target")
    )
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).isEmpty()


def test_failed_upsert_leaves_table_unchanged(spark, example_root, tmp_path):
    reports_df = open_feeds(spark, example_root).records("biogrid")
    current_df = merge_curated_reports(reports_df, 1, str(tmp_path))
    table = KeyedTable(spark, str(tmp_path), GENE_PAIR)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.upsert(
            current_df.withColumn(
                "source", F.raise_error("made-up failure").cast("string")
            )
        )
    assert_rows_equal(table.read(), collect_rows(current_df))
    assert (
        merge_curated_reports(reports_df, 2, str(tmp_path))
        .filter("last_delivery = 2")
        .count()
        == 4
    )


def test_diff_by_key_is_null_safe(spark):
    old_df = create_literal_df(
        spark, [(1, None), (2, None), (3, None)], "key int, value string"
    )
    new_df = create_literal_df(
        spark, [(1, None), (2, "set"), (4, None)], "key int, value string"
    )
    changes_df = diff_by_key(old_df, new_df, ["key"]).select("key", "change")
    assert_rows_equal(changes_df, [(2, "changed"), (3, "removed"), (4, "added")])


def test_release_diff_compares_top_ranked_reports(spark, example_root):
    reports_df = open_feeds(spark, example_root).records("biogrid")
    old_df = reports_df.filter("interaction_id IN (11, 14, 16)")
    new_df = reports_df.filter("interaction_id IN (11, 13, 14, 15, 17)")
    expected = [
        (1, 2, "changed", 10.5, 20.0, "11", "13"),
        (2, 3, "removed", None, None, "16", None),
        (2, 1, "added", None, 0.5, None, "17"),
    ]
    assert_rows_equal(diff_curated_releases(old_df, new_df), expected)
