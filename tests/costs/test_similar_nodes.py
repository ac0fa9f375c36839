from biograph.network.neighbourhoods import find_similar_nodes
from biograph.network.structure import Network
from tests.support.compare import assert_rows_equal, settings
from tests.support.costs import measured, random_edges, stored

NUM_PERMUTATIONS = 94


def test_shuffles_signatures_once_and_finds_hubs_with_identical_neighbours(spark):
    hub_edges = [(hub, node) for hub in (-1, -2) for node in range(1_500)]
    network = Network(stored(spark, random_edges(3_000, 30_000) + hub_edges))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        assert_rows_equal(find_similar_nodes(network), [(-2, -1, 1_500, 1.0)])
    assert metrics["rows"] < 2 * NUM_PERMUTATIONS * 3_000
