"""Test that incomplete writes are detected and unmanaged files are never deleted."""

from pathlib import Path

import pytest

from biograph.errors import (
    MissingInputError,
    MissingSharedDirectoryError,
    UnsafeOutputError,
)
from biograph.session import apply_defaults, create_literal_df
from biograph.storage import scratch
from biograph.storage.filesystem import SUPERSEDED_MARKER, safe_join_path
from biograph.storage.keyed import KeyedTable
from biograph.storage.tables import MANIFEST_FILE, StoredTable
from tests.support.compare import assert_rows_equal, settings


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key int, value string")


def test_overwrite_replaces_data_and_updates_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    assert table.version() is None
    table.write(spark.range(5))
    first_version = table.version()
    table.write(spark.range(2), {"mode": "second"})
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.version() not in (None, first_version)
    assert table.is_made_from({"mode": "second"})
    assert not table.is_made_from({})


@pytest.mark.parametrize("harm", ["no receipt", "torn receipt", "lost file"])
def test_reading_corrupt_table_raises(spark, tmp_path, harm):
    table = StoredTable(spark, str(tmp_path))
    table.write(spark.range(50))
    manifest_path = tmp_path / MANIFEST_FILE
    if harm == "torn receipt":
        manifest_path.write_text(manifest_path.read_text()[:20])
    else:
        (
            manifest_path if harm == "no receipt" else next(tmp_path.glob("part-*"))
        ).unlink()
    with pytest.raises(MissingInputError):
        table.read()


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    table.write(spark.range(2))
    with pytest.raises(Exception, match="made to fail"):
        table.write(
            spark.range(9).filter("assert_true(id < 8, 'made to fail') IS NULL")
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert list(tmp_path.iterdir()) == [tmp_path / "table"]


def test_overwrite_archives_previous_version(spark, tmp_path):
    for num_rows in (1, 2):
        StoredTable(spark, str(tmp_path / "table")).write(spark.range(num_rows))
    (archived_path,) = (tmp_path / SUPERSEDED_MARKER).iterdir()
    assert_rows_equal(StoredTable(spark, str(archived_path)).read(), [(0,)])


def test_tidy_removes_intermediate_tables_and_keeps_result(spark):
    @scratch.tidy
    def job():
        first_df, second_df = scratch.materialize_all(spark.range(2), spark.range(1))
        return first_df.union(second_df)

    scratch_dir = Path(
        scratch.scratch_folder(spark, "any").removeprefix("file:")
    ).parent
    paths_before = set(scratch_dir.iterdir())
    assert_rows_equal(job(), [(0,), (0,), (1,)])
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_unmanaged_files_are_not_overwritten(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(UnsafeOutputError):
            StoredTable(spark, str(path)).write(spark.range(1))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize("name", ["", "..", "../up", "a/b", "*"])
def test_safe_join_path_rejects_unsafe_names(name):
    with pytest.raises(UnsafeOutputError):
        safe_join_path("folder", name)


def test_intermediate_tables_persist_in_checkpoint_dir_until_released(spark, tmp_path):
    df = scratch.materialize(spark.range(3))
    (table_dir,) = {Path(uri.removeprefix("file://")).parent for uri in df.inputFiles()}
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in str(table_dir)
    df.write.parquet(str(tmp_path / "foreign"))
    scratch.release(df, spark.read.parquet(str(tmp_path / "foreign")))
    assert not table_dir.exists()
    assert (tmp_path / "foreign").exists()


def test_get_checkpoint_dir_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(MissingSharedDirectoryError):
        scratch.get_checkpoint_dir(spark)


def test_apply_defaults_preserves_user_config(spark):
    user_conf = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    with settings(spark, user_conf):
        assert {
            key: apply_defaults(spark).conf.get(key) for key in user_conf
        } == user_conf


def test_keyed_table_returns_latest_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], changes_per_snapshot=2)
    expected = {}
    assert table.read() is None
    for batch_id in range(6):
        changes = {batch_id % 2: f"batch {batch_id}", 10 + batch_id: "new"}
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
    assert_rows_equal(
        table.read(only=make_key_value_df(spark, (0, ""), (99, ""))), [(0, "batch 4")]
    )
    row_counts = [
        spark.read.parquet(str(batch_dir)).count()
        for batch_dir in sorted(tmp_path.iterdir())
    ]
    assert row_counts == [2, 2, 2, 6, 2, 2]


def test_keyed_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, (1, "first")), batch_id=0)
    table.upsert(make_key_value_df(spark, (1, "replayed")), batch_id=0)
    make_key_value_df(spark, (1, "unfinished")).write.parquet(
        str(tmp_path / "batch-00000001")
    )
    assert_rows_equal(table.read(), [(1, "first")])
    table.upsert(make_key_value_df(spark, (2, "second")), batch_id=1)
    assert_rows_equal(table.read(), [(1, "first"), (2, "second")])
