"""End-to-end tests for every CLI command."""

import pytest

from biograph.cli import main
from biograph.plans.steps import STEPS


@pytest.fixture
def run(spark, example_root, tmp_path):
    def run_command(command, input_path=example_root):
        return main(
            [*command.split(), "--input", input_path, "--output", str(tmp_path)]
        )

    return run_command


def test_list_shows_steps_and_jobs(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(step.name in stdout for step in STEPS)
    assert "gene_pagerank: Score how central" in stdout


def test_stage_step_and_resumed_build(run, capsys, tmp_path):
    assert run("stage 0") == 0
    assert run("step 1_tt string_target_target") == 0
    assert run("build --resume --steps string_target_target ctd_target_disease") == 0
    assert capsys.readouterr().out.splitlines()[-2:] == [
        f"kept {tmp_path}/stage-1/string_target_target",
        f"written {tmp_path}/stage-1/ctd_target_disease",
    ]


@pytest.mark.parametrize(
    ("command", "hint"),
    [
        ("stage 2", "0, 1_td, 1_tt"),
        ("step 0 genes", "entrez_genes"),
        ("step 1_td jensenlab_target_disease", "stage-0/entrez_genes"),
        ("build --files genes=x", "gene_info"),
        ("job top_gene_partners --set top=1", "limit"),
    ],
)
def test_invalid_command_exits_with_actionable_error(
    run, capsys, tmp_path, command, hint
):
    assert run(command) == 2
    assert hint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_job_accepts_arguments_and_writes_result(spark, run, rough_root, tmp_path):
    assert run("job top_gene_partners --set limit=2", rough_root) == 0
    result_df = spark.read.parquet(str(tmp_path / "results/top_gene_partners"))
    assert {row.position for row in result_df.collect()} == {1, 2}


def test_merge_diff_and_export(spark, run, empty_root, example_downloads, tmp_path):
    assert run("merge curated_edges --delivery 1") == 0
    assert run(f"diff --previous {empty_root}") == 0
    assert run("export-database", f"{example_downloads}/disgenet/disgenet_2020.db") == 0
    row_counts = {
        "current/curated_edges/*": 4,
        "results/curated_*": 4,
        "stage-0/geneAttributes": 1,
    }
    assert {
        path: spark.read.parquet(f"{tmp_path}/{path}").count() for path in row_counts
    } == row_counts
