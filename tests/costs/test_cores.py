from itertools import pairwise

from biograph.network import cores
from biograph.network.structure import Network
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.costs import measured, random_edges, stored


def assert_cores(spark, edges, arcs_per_block):
    actual = cores.compute_core_numbers(
        Network(stored(spark, edges)), arcs_per_block
    ).drop("degree")
    assert_rows_equal(
        actual,
        list(brute_force.core_numbers(brute_force.build_adjacency_sets(edges)).items()),
    )


def test_arcs_are_not_reshuffled_every_iteration(spark):
    edges = random_edges(300, 3_000)
    with measured(spark) as metrics:
        assert_cores(spark, edges, 2_000)
    assert metrics["rows"] < 5 * len(edges)


def test_ladder_graph_converges_when_exchange_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(cores, "_EXCHANGES", 1)
    path_edges = [*pairwise(range(40)), *pairwise(range(100, 140))]
    assert_cores(spark, path_edges + [(node, 100 + node) for node in range(40)], 230)
