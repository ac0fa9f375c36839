"""Test that every job succeeds on empty feeds."""

import pytest

from biograph.job_index import JOBS

# Summary jobs still return zero-filled rows when the input is empty.
SUMMARY_ROWS = {
    "build_graph_tables": 15,
    "build_and_measure_text": 15,
    "resume_build": 15,
    "gene_disease_stage": 5,
    "graph_bulk_export": 6,
    "feed_column_profile": 30,
    "compat_differences": 7,
    "mapping_loss": 3,
    "source_overlap": 6,
    "approx_score_quantiles": 30,
}


@pytest.fixture(scope="module")
def results(start_jobs, empty_root):
    return start_jobs(empty_root)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_feeds(results, name):
    assert results[name].result().num_rows == SUMMARY_ROWS.get(name, 0)
