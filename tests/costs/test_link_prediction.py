from biograph.learning.recommenders import predict_links
from biograph.network.structure import Network
from tests.support import brute_force
from tests.support.compare import collect_rows
from tests.support.costs import measured, random_edges, stored


def test_common_neighbour_pairs_are_not_shuffled_individually(spark):
    edges = random_edges(2_000, 40_000)
    num_pairs = sum(
        len(neighbours) ** 2
        for neighbours in brute_force.build_adjacency_sets(edges).values()
    )
    with measured(spark) as metrics:
        assert (
            len(collect_rows(predict_links(Network(stored(spark, edges)), 3))) == 6_000
        )
    assert metrics["rows"] < num_pairs / 5
