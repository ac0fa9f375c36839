from itertools import combinations

from biograph.network.communities import find_communities
from biograph.network.structure import Network
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.costs import measured, random_edges, stored


def test_candidate_communities_of_non_hub_nodes_are_not_shuffled(spark):
    edges = random_edges(600, 24_000)
    with measured(spark) as metrics:
        assert len(collect_rows(find_communities(Network(stored(spark, edges))))) == 600
    assert metrics["rows"] < 5 * len(edges)


def test_hub_handling_does_not_change_community_assignments(spark):
    cliques = [
        pair for start in (0, 10) for pair in combinations(range(start, start + 5), 2)
    ]
    edges = stored(spark, cliques + [(-1, node) for node in (0, 1, 2, 3, 4, 10, 11)])
    assert_rows_equal(
        find_communities(Network(edges, 6)),
        collect_rows(find_communities(Network(edges))),
    )
