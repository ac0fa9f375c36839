import pytest

from biograph.network.structure import Network
from biograph.network.walks import random_walk_with_restart
from tests.support import brute_force
from tests.support.compare import collect_rows
from tests.support.costs import measured, random_edges, stored


def test_propagation_does_not_shuffle_rows_per_topic_and_iteration(spark):
    edges = [(a, b, 1.0 + (a + b) % 3) for a, b in random_edges(300, 1_500)]
    network = Network(stored(spark, edges, "a bigint, b bigint, weight double"))
    seeds = stored(
        spark, [(topic, topic) for topic in range(10)], "topic int, node bigint"
    )
    with measured(spark) as metrics:
        actual = {
            row[:2]: row[3]
            for row in collect_rows(random_walk_with_restart(network, seeds, 13))
        }
    arcs = edges + [(b, a, weight) for a, b, weight in edges]
    expected = {
        (topic, node): score
        for topic in range(10)
        for node, score in brute_force.propagate_labels(arcs, {topic}, 13).items()
    }
    assert actual == pytest.approx(expected, rel=1e-12)
    assert metrics["rows"] < 3 * len(actual)
