from itertools import pairwise

from biograph.network import distances
from biograph.network.paths import compute_hops_from_each_source
from biograph.network.structure import Network
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.costs import measured, random_edges, stored


def test_bfs_from_hubs_does_not_shuffle_a_row_per_hub_node_pair(spark):
    edges = random_edges(500, 2_000) + [(-1, node) for node in range(500)]
    anchors, query_nodes = (
        stored(spark, [(0, node)], "topic int, node bigint") for node in (-1, 7)
    )
    with measured(spark) as metrics:
        actual = distances.compute_distances_to_sets(
            Network(stored(spark, edges)), anchors, query_nodes, 50
        )
        assert_rows_equal(actual, [(0, 7, 1)])
    assert metrics["rows"] < 50 * 500


def test_hops_from_each_source_match_brute_force_on_paths_cycles_and_hubs(spark):
    edges = [
        *random_edges(20, 50),
        *pairwise([0, *range(30, 40), 1]),
        *pairwise([50, 51, 52, 50]),
    ]
    adjacency = brute_force.build_adjacency_sets(edges)
    sources = [3, 33, 50]
    expected_hops = [brute_force.search(adjacency, {source})[0] for source in sources]
    actual = collect_rows(
        compute_hops_from_each_source(Network(stored(spark, edges), 6), sources)
    )
    assert sorted(actual) == [
        (n, [hops.get(n) for hops in expected_hops]) for n in sorted(adjacency)
    ]
