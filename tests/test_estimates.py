"""Compare sketch-based estimates with exact results."""

from collections import defaultdict

import pytest

from biograph.reports import estimates
from biograph.sql_definitions import get_definition_query
from tests.support.compare import collect_rows, run_sql


@pytest.fixture(params=["sample_root", "rough_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_publication_counts(spark, root):
    publications_by_group = defaultdict(list)
    for row in run_sql(root, get_definition_query("public_evidence")).to_pylist():
        groups = {
            "gene": row["gene_nid"],
            "disease": row["disease_nid"],
            "year": row["pub_year"],
        }
        for level, group in (groups | {"all": 0}).items():
            if group is not None and row["publication"] is not None:
                publications_by_group[level, group].append(row["publication"])
    actual = collect_rows(estimates.approx_publication_counts(spark, root))
    for level, group, evidence_rows, estimate in actual:
        publications = publications_by_group.pop((level, group))
        assert evidence_rows == len(publications)
        assert estimate == pytest.approx(len(set(publications)), rel=0.05, abs=1)
    assert not publications_by_group


def test_score_quantiles(spark, root):
    links = run_sql(root, "FROM string_links").to_pydict()
    actual = collect_rows(estimates.approx_score_quantiles(spark, root))
    assert len({row[:2] for row in actual}) == len(actual) == 30
    for name, percentile, count, score in actual:
        values = [value for value in links[name] if value and value > 0]
        assert count == len(values)
        assert score in values
        assert (
            sum(value < score for value in values) / count <= percentile / 100 + 0.001
        )
        assert (
            sum(value <= score for value in values) / count >= percentile / 100 - 0.001
        )
