"""Compare network algorithms with brute-force results on a small graph of edge-case topologies."""

import math
import random
from itertools import chain, combinations, pairwise
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from biograph.network import distances, neighbourhoods
from biograph.network.communities import find_communities
from biograph.network.components import connected_components
from biograph.network.cores import compute_core_numbers
from biograph.network.loops import find_strongly_connected_components
from biograph.network.modules import compute_group_modules
from biograph.network.paths import find_nearest_sources
from biograph.network.proximity import compute_proximity_scores
from biograph.network.structure import Network
from biograph.network.walks import pagerank, random_walk_with_restart
from biograph.session import create_literal_df
from biograph.storage import scratch
from biograph.storage.scratch import materialize
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows

HUB_NODE = 0


def make_test_edges():
    rng = random.Random(3)
    star = [(HUB_NODE, leaf) for leaf in range(1, 61)]
    cliques = [*combinations(range(1, 8), 2), *combinations(range(70, 76), 2), (7, 70)]
    tail = pairwise([60, *range(100, 108)])
    small_components = [(200, 201), (-5, 2**63 - 1), (210, 211), (211, 212), (210, 212)]
    random_edges = [sorted(rng.sample(range(10, 40), 2)) for _ in range(70)]
    return sorted(
        {
            tuple(edge)
            for edge in (*star, *cliques, *tail, *small_components, *random_edges)
        }
    )


EDGES = make_test_edges()
NEIGHBOURS = brute_force.build_adjacency_sets(EDGES)


def stored(spark, rows, schema="a bigint, b bigint"):
    return materialize(create_literal_df(spark, rows, schema))


@pytest.fixture(scope="module")
def network(spark):
    """Build the test network with tiny shards so the hub and cliques span multiple shards."""
    return Network(stored(spark, EDGES), arcs_per_shard=5)


@pytest.fixture
def stored_tables(monkeypatch):
    """Return a list that records one entry per scratch table written."""
    calls = []
    original_scratch_folder = scratch.scratch_folder
    monkeypatch.setattr(
        scratch,
        "scratch_folder",
        lambda *args: calls.append(args) or original_scratch_folder(*args),
    )
    return calls


def test_send_reaches_each_neighbour_once_and_splits_hub_across_partitions(network):
    with network.messaging() as send:
        actual = collect_rows(
            send(network.nodes).select("sender", "node", F.spark_partition_id())
        )
    arcs = [(node, neighbour) for node in NEIGHBOURS for neighbour in NEIGHBOURS[node]]
    assert sorted(row[:2] for row in actual) == sorted(arcs)
    assert (
        len({partition_id for sender, _, partition_id in actual if sender == HUB_NODE})
        >= 4
    )


def test_connected_components(network):
    assert_rows_equal(
        connected_components(network.edges), brute_force.component_rows(NEIGHBOURS)
    )


def test_connected_components_on_long_path(spark):
    actual_df = connected_components(stored(spark, list(pairwise(range(5_000)))))
    assert_rows_equal(
        actual_df.groupBy("component", "size").count(), [(0, 5_000, 5_000)]
    )


def test_pagerank(network):
    ranks = {
        node: rank for node, _, rank in collect_rows(pagerank(network, iterations=6))
    }
    assert ranks == pytest.approx(brute_force.pagerank(NEIGHBOURS, 6), rel=1e-12)


def test_random_walk_uses_edge_weights_and_ignores_unknown_seeds(spark):
    weighted_edges = [(a, b, float(1 + (a + b) % 4)) for a, b in EDGES]
    arcs = weighted_edges + [(b, a, weight) for a, b, weight in weighted_edges]
    seeds = [
        ("tail", 107),
        ("two", HUB_NODE),
        ("two", 200),
        ("two", 999),
        ("none", 999),
    ]
    network = Network(
        stored(spark, weighted_edges, "a bigint, b bigint, weight double"), 5
    )
    scores = collect_rows(
        random_walk_with_restart(
            network, stored(spark, seeds, "topic string, node bigint"), 4
        )
    )
    expected = {
        (topic, node, node in seed_nodes): score
        for topic, seed_nodes in brute_force.group_by_key(seeds).items()
        for node, score in brute_force.propagate_labels(arcs, seed_nodes, 4).items()
    }
    assert {row[:3]: row[3] for row in scores} == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("sources", [[3, 2, 75, 201, 999], []])
def test_nearest_sources(spark, network, sources):
    actual_df = find_nearest_sources(
        network, stored(spark, [(s,) for s in sources], "node bigint")
    )
    assert_rows_equal(actual_df, brute_force.nearest_source_rows(NEIGHBOURS, sources))


def test_nearest_sources_and_core_numbers_on_chains_and_cycles(spark):
    cycle = pairwise([*range(300, 309), 300])
    attached_cycle = pairwise([70, *range(310, 317), 70])
    parallel_paths = [
        pairwise([1, *range(start, start + n), 71])
        for start, n in ((320, 1), (330, 2), (340, 9))
    ]
    edges = [
        *EDGES,
        *cycle,
        *attached_cycle,
        *chain(*parallel_paths),
        *pairwise([*range(350, 356), 350]),
    ]
    network = Network(stored(spark, edges))
    adjacency = brute_force.build_adjacency_sets(edges)
    sources = [75, 3, 104, 210, 352]
    actual_df = find_nearest_sources(
        network, stored(spark, zip(sources), "node bigint")
    )
    assert_rows_equal(actual_df, brute_force.nearest_source_rows(adjacency, sources))
    cores = brute_force.core_numbers(adjacency)
    assert_rows_equal(compute_core_numbers(network).drop("degree"), list(cores.items()))


def test_nearest_sources_at_both_ends_of_long_path(spark, stored_tables):
    path_network = Network(stored(spark, list(pairwise(range(3_001)))))
    actual_df = find_nearest_sources(
        path_network, stored(spark, [(0,), (3_000,)], "node bigint")
    )
    assert_rows_equal(
        actual_df,
        [(node, *min((node, 0), (3_000 - node, 3_000))) for node in range(3_001)],
    )
    assert len(stored_tables) < 30


@pytest.mark.parametrize("arcs_per_block", [20, 1_000_000])
def test_core_numbers(network, arcs_per_block):
    cores = brute_force.core_numbers(NEIGHBOURS)
    expected = [(node, len(NEIGHBOURS[node]), core) for node, core in cores.items()]
    assert_rows_equal(compute_core_numbers(network, arcs_per_block), expected)


def test_core_numbers_on_cycle_with_long_tail_and_small_blocks(spark, stored_tables):
    edges = [*pairwise(range(3_000)), (0, 9)]
    cores_df = compute_core_numbers(Network(stored(spark, edges)), 20).select(
        "node", "core_number"
    )
    assert_rows_equal(
        cores_df, [(node, 2 if node < 10 else 1) for node in range(3_000)]
    )
    assert len(stored_tables) < 40


def test_count_triangles(network):
    actual = collect_rows(neighbourhoods.count_triangles(network))
    assert len(actual) == len(NEIGHBOURS)
    for node, degree, triangles, clustering in actual:
        assert triangles == brute_force.count_triangles(NEIGHBOURS, node)
        assert clustering == pytest.approx(triangles / max(math.comb(degree, 2), 1))


@pytest.mark.parametrize(("threshold", "min_degree"), [(0.5, 5), (0.2, 2), (1.0, 1)])
def test_similar_nodes_match_brute_force(network, threshold, min_degree):
    expected = brute_force.similar_pairs(NEIGHBOURS, threshold, min_degree)
    assert expected
    assert_rows_equal(
        neighbourhoods.find_similar_nodes(network, threshold, min_degree), expected
    )


@pytest.mark.parametrize("nodes", [2_000, 4_000])
def test_shared_hubs_generate_few_candidate_pairs(spark, nodes):
    rng = random.Random(nodes)
    edges = [
        (n, -hub) for n in range(nodes) for hub in [1, *rng.sample(range(2, 200), 6)]
    ]
    assert (
        neighbourhoods.generate_candidate_pairs(
            Network(stored(spark, edges)), 0.5, 5
        ).count()
        < 20 * nodes
    )


def test_long_path_splits_into_connected_communities(spark):
    edges = list(pairwise(range(3_000)))
    community = {
        row[0]: row[2]
        for row in collect_rows(find_communities(Network(stored(spark, edges))))
    }
    assert sum(community[a] != community[b] for a, b in edges) + 1 == len(
        set(community.values())
    )
    assert (
        brute_force.modularity(brute_force.build_adjacency_sets(edges), community)
        >= 0.9
    )


def test_strongly_connected_components(spark):
    rng = random.Random(7)
    arcs = {tuple(rng.sample(range(90), 2)) for _ in range(120)}
    arcs |= {*pairwise([5, *range(100, 160), 110]), (159, 600), (600, 601), (601, 600)}
    assert_rows_equal(
        find_strongly_connected_components(stored(spark, arcs)),
        brute_force.strong_component_rows(arcs),
    )


def test_communities_separate_cliques_joined_by_single_edge(spark):
    cliques = [range(start, start + 8) for start in (0, 10, 20, 30)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (7, 10),
        (17, 20),
    ]
    actual_df = find_communities(Network(stored(spark, edges))).drop("degree")
    assert_rows_equal(
        actual_df, [(node, clique[0], 8) for clique in cliques for node in clique]
    )


def test_group_modules_exclude_paths_through_non_members(spark, network):
    rng = random.Random(5)
    memberships = [
        (f"g{g}", node) for g in range(12) for node in rng.sample(range(110), 30)
    ]
    memberships += [("all", node) for node in NEIGHBOURS] + [("outside", 999)]
    actual_df = compute_group_modules(
        network, stored(spark, memberships, "`group` string, node bigint")
    )
    assert_rows_equal(actual_df, brute_force.module_rows(NEIGHBOURS, memberships))


@pytest.mark.parametrize("nodes", [1_000, 4_000])
def test_proximity_does_not_materialize_all_topic_node_distances(
    spark, monkeypatch, nodes
):
    rng = random.Random(nodes)
    num_topics = nodes // 10
    row_counts = []
    edges = {tuple(sorted(rng.sample(range(nodes), 2))) for _ in range(2 * nodes)}
    edges |= {(-1, node) for node in range(0, nodes, 2)}
    memberships = (
        {(t % num_topics, rng.randrange(nodes)) for t in range(3 * num_topics)}
        for _ in "ap"
    )

    def materialize_and_count(df):
        df = materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(distances, "materialize", materialize_and_count)
    membership_dfs = (
        stored(spark, pairs, "topic int, node bigint") for pairs in memberships
    )
    assert (
        compute_proximity_scores(Network(stored(spark, edges)), *membership_dfs).count()
        == num_topics
    )
    assert sum(row_counts) < 25 * nodes


def test_proximity_is_exact_when_every_node_is_sampled(spark, network):
    rng, nodes = random.Random(11), sorted(NEIGHBOURS)
    topic_sources = [
        (topic, node) for topic in range(70) for node in [*rng.sample(nodes, 2), 999]
    ]
    topic_targets = [
        (topic, node) for topic in range(1, 72) for node in rng.sample(nodes, 4)
    ]
    schema = "topic int, node bigint"
    # 44 nodes have degree < 4 and 38 have degree >= 4, so bins of at least 30 split at degree 4.
    scores_df = compute_proximity_scores(
        network,
        stored(spark, topic_sources, schema),
        stored(spark, topic_targets, schema),
        nodes_per_bin=30,
    )
    actual = {row[0]: row[1:] for row in collect_rows(scores_df)}
    for topic, sources in brute_force.group_by_key(topic_sources).items():
        distance, _ = brute_force.search(NEIGHBOURS, sources - {999})
        reachable = (
            brute_force.group_by_key(topic_targets).get(topic, set()) & distance.keys()
        )
        if reachable:
            bin_distances = [
                [
                    d
                    for n, d in distance.items()
                    if (len(NEIGHBOURS[n]) < 4) == (degree < 4)
                ]
                for degree in (len(NEIGHBOURS[target]) for target in reachable)
            ]
            mean = fmean(map(distance.get, reachable))
            baseline_mean = fmean(map(fmean, bin_distances))
            std_error = math.sqrt(sum(map(pvariance, bin_distances))) / len(reachable)
            expected = (
                2,
                len(reachable),
                mean,
                baseline_mean,
                (mean - baseline_mean) / std_error,
            )
            assert actual.pop(topic) == pytest.approx(expected)
    assert not actual
