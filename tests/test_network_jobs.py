"""Test network jobs end to end against brute-force results computed from SQL-defined inputs."""

from itertools import pairwise
from statistics import fmean, median

import pytest

from biograph.network import jobs
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows, sql_rows


@pytest.fixture(scope="module")
def genes(rough_root):
    return brute_force.build_adjacency_sets(sql_rows(rough_root, "gene_network"))


@pytest.fixture(scope="module")
def proteins(sample_root):
    return brute_force.build_adjacency_sets(sql_rows(sample_root, "protein_neighbours"))


def test_gene_components(spark, rough_root, genes):
    assert_rows_equal(
        jobs.gene_components(spark, rough_root), brute_force.component_rows(genes)
    )


def test_gene_pagerank(spark, rough_root, genes):
    actual = {
        row[:2]: row[2] for row in collect_rows(jobs.gene_pagerank(spark, rough_root))
    }
    expected = {
        (g, len(genes[g])): rank for g, rank in brute_force.pagerank(genes).items()
    }
    assert actual == pytest.approx(expected, rel=1e-10)
    assert sum(actual.values()) == pytest.approx(1)


def test_hops_to_drug_targets(spark, rough_root, genes):
    targets = [gene for (gene,) in sql_rows(rough_root, "approved_targets")]
    assert targets
    expected = brute_force.nearest_source_rows(genes, targets)
    assert_rows_equal(jobs.hops_to_drug_targets(spark, rough_root), expected)


def test_approx_betweenness_top_genes_overlap_exact_ranking(spark, rough_root, genes):
    approx = {
        row[0]: row[2]
        for row in collect_rows(jobs.approx_gene_betweenness(spark, rough_root))
    }
    exact = brute_force.betweenness(genes)
    approx_top, exact_top = (
        set(sorted(scores, key=scores.get)[-10:]) for scores in (approx, exact)
    )
    assert approx.keys() == exact.keys()
    assert len(approx_top & exact_top) >= 8


def test_approx_betweenness_is_within_error_bounds(spark, sample_root):
    adjacency = brute_force.build_adjacency_sets(sql_rows(sample_root, "gene_network"))
    exact = brute_force.vectorized_betweenness(adjacency)
    actual = collect_rows(jobs.approx_gene_betweenness(spark, sample_root))
    assert (
        fmean(abs(value - exact[g]) <= bound + 1e-6 for g, _, value, bound in actual)
        >= 0.95
    )
    assert (
        median(abs(row[2] / exact[row[0]] - 1) for row in actual if exact[row[0]])
        < 0.15
    )


def test_pathway_feedback_loops(spark, rough_root):
    edges = sql_rows(rough_root, "pathwaycommons_target_target")
    undirected_types = (None, "interacts-with", "in-complex-with")
    arcs = {
        (a, b)
        for a, b, edge_type, *_ in edges
        if a != b and edge_type not in undirected_types
    }
    expected = brute_force.strong_component_rows(arcs)
    assert expected
    assert_rows_equal(jobs.pathway_feedback_loops(spark, rough_root), expected)


def test_disease_target_proximity_uses_per_disease_targets(spark, rough_root, genes):
    evidence = sql_rows(rough_root, "concept_genes")
    targets = brute_force.group_by_key(row[:2] for row in evidence if row[4])
    disease_genes = brute_force.group_by_key(
        row[:2] for row in evidence if row[2] > row[4] and row[1] in genes
    )
    expected = {}
    for concept in targets.keys() & disease_genes.keys():
        distance, _ = brute_force.search(genes, disease_genes[concept])
        if hops := [distance[gene] for gene in targets[concept] if gene in distance]:
            expected[concept, len(disease_genes[concept]), len(hops)] = sum(hops) / len(
                hops
            )
    actual = collect_rows(jobs.disease_target_proximity(spark, rough_root))
    assert expected
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_disorder_propagation(spark, rough_root):
    arcs = [arc for arc in sql_rows(rough_root, "scored_neighbours") if arc[2] > 0]
    associations = sql_rows(rough_root, "psygene_target_disease")
    expected = {
        (disorder, gene, gene in seeds): score
        for disorder, seeds in brute_force.group_by_key(
            (r[1], r[0]) for r in associations if r[1]
        ).items()
        for gene, score in brute_force.propagate_labels(arcs, seeds).items()
    }
    actual = collect_rows(jobs.disorder_propagation(spark, rough_root))
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, rel=1e-10)


def test_disease_modules(spark, rough_root):
    adjacency = brute_force.build_adjacency_sets(
        sql_rows(rough_root, "curated_neighbours")
    )
    memberships = [pair[::-1] for pair in sql_rows(rough_root, "associations")]
    expected = brute_force.module_rows(adjacency, memberships)
    assert_rows_equal(jobs.disease_modules(spark, rough_root), expected)


def test_identifier_clusters(spark, rough_root):
    crosswalk = sql_rows(rough_root, "identifier_crosswalk")
    ids_by_xref = brute_force.group_by_key((row[1:], row[0]) for row in crosswalk)
    adjacency = brute_force.build_adjacency_sets(
        pair for ids in ids_by_xref.values() for pair in pairwise(ids)
    )
    assert_rows_equal(
        jobs.identifier_clusters(spark, rough_root),
        brute_force.component_rows(adjacency),
    )


def test_protein_core_numbers(spark, sample_root, proteins):
    cores = brute_force.core_numbers(proteins)
    expected = [
        (protein, len(proteins[protein]), core) for protein, core in cores.items()
    ]
    assert_rows_equal(jobs.protein_core_numbers(spark, sample_root), expected)


def test_similar_proteins(spark, sample_root, proteins):
    assert_rows_equal(
        jobs.similar_proteins(spark, sample_root), brute_force.similar_pairs(proteins)
    )


def test_protein_communities_have_high_modularity_and_min_member_ids(
    spark, sample_root, proteins
):
    actual = collect_rows(jobs.protein_communities(spark, sample_root))
    members = brute_force.group_by_key((row[2], row[0]) for row in actual)
    component = {row[0]: row[1] for row in brute_force.component_rows(proteins)}
    assert sorted(row[:2] for row in actual) == sorted(
        (p, len(proteins[p])) for p in proteins
    )
    for protein, _, community, size in actual:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert component[protein] == component[community]
    assert brute_force.modularity(proteins, {row[0]: row[2] for row in actual}) >= 0.45


def test_approx_two_hop_reach_is_within_tolerance_even_near_hub(
    spark, sample_root, proteins
):
    actual = collect_rows(jobs.approx_two_hop_reach(spark, sample_root))
    assert len(actual) == len(proteins)
    for protein, degree, reach in actual:
        neighbours = proteins[protein]
        assert degree == len(neighbours)
        assert reach == pytest.approx(
            len(neighbours.union(*map(proteins.get, neighbours))), rel=0.1, abs=2
        )
