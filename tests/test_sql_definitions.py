"""Test that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from biograph.job_index import JOBS
from biograph.sql_definitions import DEFINITION_NAMES, get_definition_query
from tests.support.compare import assert_matches_sql

# Job name to result name, for jobs where the two differ.
RESULT_NAMES = {
    "build_graph_tables": "table_summaries",
    "gene_disease_stage": "gene_disease_counts",
    "build_alias_lookup": "alias_lookup",
    "harmonize_disease_ids": "disease_concepts",
    "graph_bulk_export": "bulk_export_counts",
    "genes_of_network_proteins": "protein_lookup",
    "stream_ctd_ingest": "traceable_ctd_edges",
    "stream_string_edges": "string_target_target",
    "stream_interactome_dedupe": "interactome_pairs",
    "stream_target_records": "target_records",
    "stream_monthly_interactions": "monthly_interactions",
    "stream_association_upsert": "association_summaries",
}
JOBS_WITH_SQL = [
    name for name in JOBS if RESULT_NAMES.get(name, name) in DEFINITION_NAMES
]


@pytest.fixture(scope="module")
def results(start_jobs, rough_root):
    return start_jobs(rough_root)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(results, rough_root, name):
    query = get_definition_query(RESULT_NAMES.get(name, name))
    assert_matches_sql(results[name].result(), rough_root, query)
