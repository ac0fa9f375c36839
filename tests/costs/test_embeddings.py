import numpy as np
import pytest

from biograph.learning.embeddings import embed_nodes
from biograph.network.structure import Network
from tests.support.compare import collect_rows
from tests.support.costs import measured, random_edges, stored


def test_embeddings_limit_shuffle_bytes_and_match_full_precision(spark):
    edges = random_edges(2_000, 8_000) + [(node, 2_000) for node in range(2_000)]
    network = Network(stored(spark, edges), 500)
    with measured(spark) as metrics:
        actual = np.array(
            [row[2] for row in sorted(collect_rows(embed_nodes(network)))]
        )
    adjacency = np.eye(2_001)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = 1
    hashes = np.array(collect_rows(spark.range(2_001).selectExpr("xxhash64(id)")))
    expected = ((hashes >> np.arange(64) & 1) * 2 - 1) / 8
    for _ in range(3):
        expected = adjacency @ (expected / np.log(adjacency.sum(axis=1, keepdims=True)))
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert actual == pytest.approx(expected, abs=5e-4)
    assert metrics["bytes"] < 800 * len(edges)
