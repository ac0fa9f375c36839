"""Test model quality on held-out data and model behaviour on small edge-case inputs."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest

from biograph.learning import jobs
from biograph.learning.classifiers import classify_texts, predict_probabilities
from biograph.learning.embeddings import embed_nodes
from biograph.learning.recommenders import predict_links, recommend_items
from biograph.network.structure import Network
from biograph.session import create_literal_df
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows, run_sql, sql_rows


def compute_roc_auc(positives, negatives):
    """Return the area under the ROC curve, counting each tie as 0.5."""
    sorted_negatives = np.sort(negatives)
    ranks = [
        np.searchsorted(sorted_negatives, positives, side) for side in ("left", "right")
    ]
    return np.mean(ranks) / len(sorted_negatives)


def collect_ranked_lists(rows):
    """Return ranked suggestions per subject, asserting that ranks are consecutive in score order."""
    rankings = defaultdict(list)
    for subject, rank, suggestion, _ in sorted(rows, key=lambda row: (-row[3], row[2])):
        assert suggestion not in rankings[subject]
        rankings[subject].append(suggestion)
        assert rank == len(rankings[subject])
    return rankings


def test_is_held_out_does_not_overflow_on_large_ids(spark):
    pairs = [(2**63 - 1, 2**63 - 5), (2**63 - 1, 2**63 - 2), (-3, 8), (-3, -2), (1, 3)]
    df = create_literal_df(spark, pairs, "a bigint, b bigint")
    assert_rows_equal(
        df.filter(jobs.is_held_out("a", "b")), [p for p in pairs if sum(p) % 5 == 0]
    )


def test_sentence_classifier_meets_accuracy_threshold(spark, sample_root):
    actual = collect_rows(jobs.classify_evidence_sentences(spark, sample_root))
    is_correct = [
        label == predicted for _, label, predicted in actual if label is not None
    ]
    assert len(is_correct) >= 500
    assert fmean(is_correct) >= 0.75


def test_classifies_exactly_the_held_out_and_unlabelled_sentences(spark, rough_root):
    expected = run_sql(
        rough_root,
        """
        SELECT nid, nullif(association_type, 'NA') AS label FROM gene_disease_network
        WHERE sentence NOT IN ('', 'NA') AND (label IS NULL OR nid % 5 = 0)
        """,
    )
    actual_df = jobs.classify_evidence_sentences(spark, rough_root).dropna(
        subset="predicted_type"
    )
    assert_rows_equal(
        actual_df.drop("predicted_type"),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def test_text_classifier_uses_full_text_and_ignores_test_labels(spark):
    schema = "text string, label string"
    train_df = create_literal_df(
        spark, [("red apple", "fruit"), ("blue car", "vehicle")], schema
    )
    test_df = create_literal_df(
        spark, [("filler " * 5_000 + "CAR", "new"), ("Apple!", None)], schema
    )
    actual_df = classify_texts(train_df, test_df, "text", "label").drop("text")
    assert_rows_equal(actual_df, [("new", "vehicle"), (None, "fruit")])


@pytest.mark.parametrize(
    ("known", "predicted"), [([], None), ([("?!", "only")], "only")]
)
def test_text_classifier_handles_empty_or_tokenless_training_data(
    spark, known, predicted
):
    schema = "text string, label string"
    train_df, test_df = (
        create_literal_df(spark, data, schema) for data in (known, [("word", None)])
    )
    assert_rows_equal(
        classify_texts(train_df, test_df, "text", "label"), [("word", None, predicted)]
    )


@pytest.mark.parametrize("others", [40, 2_000])
def test_text_classifier_uses_rare_tokens_regardless_of_training_size(spark, others):
    train_rows = [("same text", label) for label in ["a", "b"] * others + ["a"] * 5]
    train_rows += [("same rarity", "b")] * 4
    schema = "text string, label string"
    train_df, test_df = (
        create_literal_df(spark, data, schema)
        for data in (train_rows, [("rarity", None)])
    )
    assert_rows_equal(
        classify_texts(train_df, test_df, "text", "label"), [("rarity", None, "b")]
    )


def test_link_support_meets_auc_and_calibration_thresholds(spark, sample_root):
    actual = collect_rows(jobs.predict_link_support(spark, sample_root))
    positives, negatives = (
        [row[3] for row in actual if row[2] is label] for label in (True, False)
    )
    assert compute_roc_auc(positives, negatives) >= 0.77
    assert fmean(positives + negatives) == pytest.approx(
        len(positives) / len(actual), abs=0.04
    )


def test_link_support_covers_every_held_out_pair(spark, rough_root):
    curated = set(sql_rows(rough_root, "curated_neighbours"))
    pairs = {
        tuple(sorted(link[:2])) for link in sql_rows(rough_root, "string_target_target")
    }
    expected = [
        (a, b, (a, b) in curated) for a, b in pairs if a != b and (a + b) % 5 == 0
    ]
    actual_df = jobs.predict_link_support(spark, rough_root).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(actual_df.drop("probability"), expected)


def test_predict_probabilities_handles_single_class_training_data(spark):
    df = create_literal_df(spark, [(1, False), (2, False)], "x int, y boolean")
    assert_rows_equal(
        predict_probabilities(df, df, ["x"], "y").drop("x"), [(False, 0.25)] * 2
    )


def test_interaction_predictions_meet_recall_threshold(spark, sample_root):
    edges = [edge[:2] for edge in sql_rows(sample_root, "gene_network")]
    train_adjacency = brute_force.build_adjacency_sets(
        edge for edge in edges if sum(edge) % 5
    )
    rankings = collect_ranked_lists(
        collect_rows(jobs.predict_interactions(spark, sample_root))
    )
    for gene, partners in rankings.items():
        assert len(partners) <= 10
        assert set(partners) <= train_adjacency.keys() - train_adjacency[gene] - {gene}
    held_out = [
        (a, b)
        for a, b in edges
        if (a + b) % 5 == 0 and a in train_adjacency and b in train_adjacency
    ]
    assert (
        fmean(((b in rankings[a]) + (a in rankings[b])) / 2 for a, b in held_out)
        >= 0.25
    )


def test_link_prediction_is_exact_with_high_degree_hub(spark):
    edges = [(0, leaf) for leaf in range(1, 3_001)] + [
        (1, 2),
        (2, 3_000),
        (4_000, 4_001),
    ]
    network = Network(create_literal_df(spark, edges, "a bigint, b bigint"))
    rankings = collect_ranked_lists(collect_rows(predict_links(network, limit=3)))
    assert rankings.pop(1) == [3_000, 3, 4]
    assert rankings.pop(2) == [3, 4, 5]
    assert rankings.pop(3) == [1, 2, 4]
    assert rankings.pop(3_000) == [1, 3, 4]
    assert rankings == dict.fromkeys(range(4, 3_000), [1, 2, 3])


def test_link_prediction_with_two_overlapping_hubs_matches_brute_force(spark):
    rng = random.Random(2)
    edges = {
        (hub, leaf) for hub in (-2, -1) for leaf in rng.sample(range(1_600), 1_100)
    }
    edges |= {
        (-2, -1),
        *(tuple(sorted(rng.sample(range(1_600), 2))) for _ in range(1_500)),
    }
    adjacency = brute_force.build_adjacency_sets(edges)
    network = Network(create_literal_df(spark, edges, "a bigint, b bigint"))
    rankings = collect_ranked_lists(collect_rows(predict_links(network, limit=5)))
    for node, neighbours in adjacency.items():
        scores = Counter()
        for neighbour in neighbours:
            weight = math.ceil(1e9 / math.sqrt(len(adjacency[neighbour])))
            scores.update(
                dict.fromkeys(adjacency[neighbour] - neighbours - {node}, weight)
            )
        assert (
            rankings[node]
            == sorted(scores, key=lambda candidate: (-scores[candidate], candidate))[:5]
        )


def test_disease_recommendations_meet_recall_threshold(spark, sample_root):
    query = "SELECT DISTINCT gene_nid, disease_nid FROM gene_disease_network"
    pairs = [
        tuple(row.values())
        for row in run_sql(sample_root, query).drop_null().to_pylist()
    ]
    diseases_by_gene = brute_force.group_by_key(pair for pair in pairs if sum(pair) % 5)
    diseases = set().union(*diseases_by_gene.values())
    rankings = collect_ranked_lists(
        collect_rows(jobs.recommend_gene_diseases(spark, sample_root))
    )
    assert rankings.keys() == diseases_by_gene.keys()
    for gene, recommended in rankings.items():
        assert (
            len(set(recommended) & (diseases - diseases_by_gene[gene]))
            == len(recommended)
            == 10
        )
    held_out = [
        (g, d)
        for g, d in pairs
        if (g + d) % 5 == 0 and g in diseases_by_gene and d in diseases
    ]
    assert fmean(disease in rankings[gene] for gene, disease in held_out) >= 0.45


def test_recommendations_rank_cooccurring_items_first_then_by_popularity(spark):
    pairs = [(1, 10), (1, 11), (2, 10), (3, 12), (4, 12), (5, 12), (6, 13)]
    rankings = collect_ranked_lists(
        collect_rows(
            recommend_items(create_literal_df(spark, pairs, "user int, item int"), 5)
        )
    )
    assert rankings[2] == [11, 12, 13]
    assert rankings[6] == [12, 10, 11]


def test_recommendations_do_not_cap_cooccurring_items(spark):
    pairs = [
        *product(range(3), range(80)),
        (3, 0),
        *product(range(10, 16), range(100, 110)),
    ]
    df = create_literal_df(spark, pairs, "user int, item int")
    rankings = collect_ranked_lists(collect_rows(recommend_items(df, 79, block_rows=7)))
    assert set(rankings[3]) == set(range(1, 80))


def test_linked_proteins_have_similar_embeddings(spark, sample_root):
    adjacency = brute_force.build_adjacency_sets(
        sql_rows(sample_root, "protein_neighbours")
    )
    actual = collect_rows(jobs.protein_embeddings(spark, sample_root))
    vectors = {protein: np.array(vector) for protein, _, vector in actual}
    assert sorted(row[:2] for row in actual) == sorted(
        (p, len(adjacency[p])) for p in adjacency
    )
    rng = random.Random(1)
    proteins = sorted(adjacency)
    random_pairs = (rng.sample(proteins, 2) for _ in range(20_000))
    unlinked_scores = [
        vectors[a] @ vectors[b] for a, b in random_pairs if b not in adjacency[a]
    ]
    linked_scores = [vectors[a] @ vectors[b] for a in adjacency for b in adjacency[a]]
    assert compute_roc_auc(linked_scores, unlinked_scores) >= 0.9


def test_embeddings_have_unit_length_on_pairs_stars_and_cliques(spark):
    edges = [("", " "), *(("hub", leaf) for leaf in "abc"), *combinations("wxyz", 2)]
    network = Network(create_literal_df(spark, edges, "a string, b string"))
    vectors = np.array([row[2] for row in collect_rows(embed_nodes(network))])
    assert vectors.shape == (10, 64)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
