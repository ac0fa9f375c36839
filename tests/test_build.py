"""Tests for running, validating and resuming builds, and for reusing stored tables."""

import csv
import gzip
import logging
import shutil
import zipfile
from pathlib import Path
from unittest import mock

import pytest

from biograph import errors
from biograph.feeds.catalog import TABLE_FEEDS
from biograph.feeds.readers import open_feeds
from biograph.graph import jobs as graph_jobs
from biograph.plans import jobs
from biograph.plans.build import Build
from biograph.plans.steps import EVIDENCE_TABLES, STEP_BY_TABLE
from biograph.quality.feed_checks import feed_line_validation
from biograph.sql_definitions import get_definition_query
from biograph.storage.tables import MANIFEST_FILE
from tests.support import example_feeds, feed_files
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_written_tables(outcomes):
    return {outcome.table_name for outcome in outcomes if outcome.action == "written"}


@pytest.fixture(scope="module")
def finished_output(spark, example_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("finished")
    Build(spark, example_root, str(output_dir)).run()
    return output_dir


@pytest.fixture
def output(finished_output, tmp_path):
    """Return a copy of the completed build output that a test can safely modify."""
    return shutil.copytree(finished_output, tmp_path / "output")


def test_raw_downloads_and_parquet_feeds_produce_same_tables(spark, data_dir, tmp_path):
    tables = feed_files.read_tables(data_dir / "sf0.001")
    # Text files cannot represent null strings, so replace them with empty strings.
    for name in TABLE_FEEDS:
        defaults = [
            "" if dtype == "string" else None
            for dtype in feed_files.SCHEMAS[name].types
        ]
        tables[name] = [
            tuple(
                default if value is None else value
                for value, default in zip(row, defaults, strict=True)
            )
            for row in tables[name]
        ]
    root = feed_files.write_tables(tables, tmp_path / "parquet")
    build = Build(spark, feed_files.write_downloads(tables, tmp_path / "downloads"))
    build.run()
    for name in STEP_BY_TABLE.keys() - EVIDENCE_TABLES:
        assert_matches_sql(build.stored(name).read(), root, get_definition_query(name))


@pytest.mark.parametrize(
    ("stage", "step", "error", "message"),
    [
        ("2", "entrez_genes", errors.UnknownStageError, "0, 1_td, 1_tt"),
        (
            "1_tt",
            "entrez_genes",
            errors.UnknownStepError,
            "from: biogrid_target_target",
        ),
        (
            "1_tt",
            "string_target_target",
            errors.MissingInputError,
            "genes.*string_proteins",
        ),
    ],
)
def test_rejected_step_writes_nothing(
    spark, example_root, tmp_path, stage, step, error, message
):
    with pytest.raises(error, match=message):
        Build(spark, example_root, str(tmp_path)).run_step(stage, step)
    assert not list(tmp_path.iterdir())


def test_step_writes_only_its_table_and_logs_start_and_finish(
    spark, example_root, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "biograph"):
        Build(spark, example_root, str(tmp_path)).run_step("0", "string_protein")
    assert list(tmp_path.glob("*/*")) == [tmp_path / "stage-0" / "string_proteins"]
    assert "step string_protein: started" in caplog.text
    assert "step string_protein: finished" in caplog.text


def test_stage_reuses_stored_tables_without_modifying_other_stages(
    spark, example_root, output
):
    other_mtimes = {
        p: mtime
        for p, mtime in get_file_mtimes(output).items()
        if "_target_target" not in str(p)
    }
    build = Build(spark, example_root, str(output))
    with mock.patch.object(
        build.feeds, "records", wraps=build.feeds.records
    ) as records_spy:
        assert len(get_written_tables(build.run_stage("1_tt"))) == 4
    assert not {call.args[0] for call in records_spy.call_args_list} & {
        "gene_info",
        "string_info",
    }
    assert build.stored("string_target_target").read().count() == 2
    changed = other_mtimes.items() - get_file_mtimes(output).items()
    assert {path.parent.parent.name for path, _ in changed} == {"rejected"}


def test_resume_rebuilds_only_incomplete_tables(spark, example_root, output):
    (output / "stage-1/string_target_target" / MANIFEST_FILE).unlink()
    next((output / "stage-1/ctd_target_disease").glob("part-*")).unlink()
    initial_mtimes = get_file_mtimes(output / "stage-0")
    report = {
        row[0]: row[1:]
        for row in collect_rows(jobs.resume_build(spark, example_root, str(output)))
    }
    assert report.pop("string_target_target") == ("written", 2)
    assert report.pop("ctd_target_disease") == ("written", 1)
    assert [action for action, _ in report.values()] == ["kept"] * 13
    assert get_file_mtimes(output / "stage-0") == initial_mtimes


def test_resume_rebuilds_dependents_of_overwritten_table(spark, example_root, output):
    build = Build(spark, example_root, str(output))
    build.run_step("0", "string_protein")
    assert get_written_tables(build.run(resume=True)) == {"string_target_target"}


def test_changed_feed_invalidates_only_downstream_tables(spark, tmp_path):
    root = feed_files.write_tables(example_feeds.TABLES, tmp_path / "feeds")
    Build(spark, root, output := str(tmp_path / "output")).run()
    feed_files.write_table("string_info", [], tmp_path / "feeds/string_info.parquet")
    build = Build(spark, root, output)
    assert build.table("string_target_target").isEmpty()
    with pytest.raises(errors.MissingInputError, match="same feeds"):
        build.run_stage("1_tt")
    assert get_written_tables(build.run(resume=True)) == {
        "string_proteins",
        "string_target_target",
    }


def test_stored_tables_are_not_reused_for_different_input(spark, empty_root, output):
    assert graph_jobs.gene_nodes(spark, empty_root, str(output)).isEmpty()


def test_stage_reports_every_table_in_its_directory(spark, example_root, output):
    report = collect_rows(jobs.gene_disease_stage(spark, example_root, str(output)))
    assert len(report) == 9
    assert ("string_target_target", 2, 0) in report


def test_compressed_downloads_are_discovered_by_default(
    spark, example_downloads, tmp_path
):
    ignore_uncompressed = shutil.ignore_patterns("BIOGRID*", "*.db")
    downloads = shutil.copytree(
        example_downloads, tmp_path / "packed", ignore=ignore_uncompressed
    )
    for text_file in Path(example_downloads).glob("target-target/BIOGRID*.txt"):
        with zipfile.ZipFile(
            downloads / f"target-target/{text_file.stem}.zip", "w"
        ) as archive:
            archive.write(text_file, text_file.name)
    db_bytes = Path(example_downloads, "disgenet/disgenet_2020.db").read_bytes()
    (downloads / "disgenet/disgenet_2020.db.gz").write_bytes(gzip.compress(db_bytes))
    for name in ("biogrid_target_target", "disgenet_target_disease"):
        expected = collect_rows(Build(spark, example_downloads).table(name))
        assert_rows_equal(Build(spark, str(downloads)).refresh(name), expected)


def test_format_is_detected_per_file(spark, tmp_path):
    feed_files.write_file(tmp_path / "pairs[1].txt.gz", "A\tB\n")
    with zipfile.ZipFile(tmp_path / "pairs[2].zip", "w") as archive:
        archive.writestr("pairs.txt", "C\tD\n")
    pairs_df = open_feeds(spark, str(tmp_path), {"interactome": "pairs*"}).records(
        "interactome"
    )
    assert_rows_equal(pairs_df.drop("file_name"), [(1, "A", "B"), (1, "C", "D")])


def test_chemical_edges_exclude_direct_evidence(spark, tmp_path):
    lines = ("GA,1,d,MESH:D1,marker,Direct,1,,", "GB,2,d,MESH:D1,,Inferred,2,,")
    tables = {"disease_feed_lines": list(example_feeds.make_feed_lines("ctd", *lines))}
    edges_df = graph_jobs.chemical_gene_edges(
        spark, feed_files.write_tables(tables, tmp_path)
    )
    assert_rows_equal(edges_df, [("Inferred", 2, 1, 2.0)])


def test_legacy_and_corrected_tables_are_never_mixed(spark, example_root, output):
    legacy_build = Build(spark, example_root, str(output), compat=True)
    with pytest.raises(errors.MissingInputError):
        legacy_build.run_step("1_td", "disgenet_target_disease")
    assert len(get_written_tables(legacy_build.run(resume=True))) == 10


def test_failed_step_raises_without_blocking_other_steps(
    spark, example_downloads, tmp_path
):
    downloads = shutil.copytree(example_downloads, tmp_path / "downloads")
    uniprot_file = downloads / "uniprot/uniprot_human-0.tsv"
    uniprot_file.write_text(
        uniprot_file.read_text().replace("Gene Names (primary)", "Genes")
    )
    build = Build(spark, str(downloads), str(tmp_path / "output"))
    with pytest.raises(
        errors.MissingColumnError, match=r"-0.tsv lacks: Gene Names \(primary\)"
    ):
        build.run(["uniprot_proteins", "string_protein"])
    assert build.is_current("string_proteins")
    assert not build.is_current("uniprot_proteins")


def test_feed_path_can_be_overridden(spark, tmp_path):
    feed_files.write_file(tmp_path / "pairs.txt", "A\tB\n")
    with pytest.raises(errors.MissingInputError, match="target-target"):
        open_feeds(spark, str(tmp_path)).records("interactome")
    feeds = open_feeds(spark, str(tmp_path), {"interactome": "*.txt"})
    assert_rows_equal(feeds.records("interactome").drop("file_name"), [(1, "A", "B")])


def test_archive_missing_feed_member_raises(spark, tmp_path):
    (tmp_path / "feed.tar.gz").write_bytes(
        gzip.compress(feed_files.make_tar_bytes({"other": b"1\n"}))
    )
    with pytest.raises(errors.MissingInputError, match="member named psygenet"):
        open_feeds(spark, str(tmp_path), {"psygenet": "feed.tar.gz"}).records(
            "psygenet"
        )


def test_database_export_preserves_table_and_column_names(
    spark, example_downloads, tmp_path
):
    profile_df = jobs.export_database(
        spark, f"{example_downloads}/disgenet", str(tmp_path)
    )
    counts = {row[:2]: row[2:] for row in collect_rows(profile_df)}
    assert len(counts) == 16
    assert counts["geneDiseaseNetwork", "pmid"] == (2, 1, 1)
    exported_df = spark.read.parquet(str(tmp_path / "stage-0/geneDiseaseNetwork"))
    assert_rows_equal(
        exported_df.select("pmid", "sentence"),
        [("11", "DNA repair fails"), (None, None)],
    )


def test_failed_database_export_raises(spark, example_downloads, tmp_path):
    feed_files.write_file(tmp_path / "stage-0/geneAttributes", "in the way")
    with pytest.raises(errors.UnsafeOutputError, match="geneAttributes"):
        jobs.export_database(spark, f"{example_downloads}/disgenet", str(tmp_path))


def test_merged_network_is_reused_until_input_is_overwritten(
    spark, example_root, output
):
    expected = [(1, 2, 4), (1, 3, 2), (2, 3, 1)]
    merged_df = graph_jobs.gene_network(spark, example_root, str(output))
    assert_rows_equal(merged_df.select("gene_a", "gene_b", "origin_count"), expected)
    initial_mtimes = get_file_mtimes(output / "graph")
    graph_jobs.gene_network(spark, example_root, str(output))
    assert get_file_mtimes(output / "graph") == initial_mtimes
    Build(spark, example_root, str(output)).run(["biogrid_target_target"])
    graph_jobs.gene_network(spark, example_root, str(output))
    assert get_file_mtimes(output / "graph") != initial_mtimes


def test_bulk_export_has_unique_ids_and_no_dangling_relationships(
    spark, rough_root, tmp_path
):
    def read_records(subdir):
        for part_file in (tmp_path / "export" / subdir).glob("*/part-*.csv"):
            with open(part_file, newline="", encoding="utf-8") as file:
                yield from csv.DictReader(file)

    graph_jobs.graph_bulk_export(spark, rough_root, str(tmp_path))
    node_ids = [node["id:ID"] for node in read_records("nodes")]
    assert len(set(node_ids)) == len(node_ids)
    for subdir, endpoints_exist in {"relationships": True, "dangling": False}.items():
        endpoints = [
            {record[":START_ID"], record[":END_ID"]} for record in read_records(subdir)
        ]
        assert set(map(set(node_ids).issuperset, endpoints)) == {endpoints_exist}
    assert "best_score:long" in {
        name for record in read_records("relationships") for name in record
    }


def test_validation_quarantines_malformed_lines_and_reports_missing_columns(
    spark, tmp_path, caplog
):
    lines = [
        (*metadata, text.replace("DirectEvidence", "Evidence"))
        for *metadata, text in example_feeds.TABLES["disease_feed_lines"]
    ]
    root = feed_files.write_tables({"disease_feed_lines": lines}, tmp_path / "feeds")
    feed_line_validation(spark, root, str(tmp_path))
    feed_and_file = ("ctd", "ctd_example.tsv")
    rejected_df = spark.read.parquet(str(tmp_path / "validation/rejected_lines"))
    assert_rows_equal(
        rejected_df, [(*feed_and_file, 32, "too_few_fields", "cut\tshort")]
    )
    missing_columns_df = spark.read.parquet(
        str(tmp_path / "validation/missing_columns")
    )
    assert_rows_equal(missing_columns_df, [(*feed_and_file, "DirectEvidence")])
    assert "lacks column DirectEvidence" in caplog.text
