"""Brute-force reference implementations of the graph algorithms, using adjacency sets."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np


def build_adjacency_sets(edges):
    graph = defaultdict(set)
    for a, b, *_ in edges:
        graph[a].add(b)
        graph[b].add(a)
    return dict(graph)


def search(graph, sources):
    """Run a multi-source BFS and return each reachable node's distance and shortest-path count."""
    distance = dict.fromkeys(sources, 0)
    path_counts = Counter(sources)
    queue = list(sources)
    for node in queue:
        for neighbour in graph.get(node, ()):
            if neighbour not in distance:
                distance[neighbour] = distance[node] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distance, path_counts


def connected_components(graph):
    components, visited = [], set()
    for node in graph:
        if node not in visited:
            components.append(set(search(graph, [node])[0]))
            visited |= components[-1]
    return components


def component_rows(graph):
    components = [(min(nodes), nodes) for nodes in connected_components(graph)]
    return [
        (node, min_id, len(nodes)) for min_id, nodes in components for node in nodes
    ]


def nearest_source_rows(graph, sources):
    distances = {
        source: search(graph, [source])[0] for source in sources if source in graph
    }
    return [
        (
            node,
            *min(
                ((d[node], s) for s, d in distances.items() if node in d),
                default=(None, None),
            ),
        )
        for node in graph
    ]


def pagerank(graph, iterations=20):
    ranks = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(graph)
            + 0.85 * sum(ranks[n] / len(graph[n]) for n in neighbours)
            for node, neighbours in graph.items()
        }
    return ranks


def propagate_labels(directed_edges, seeds, iterations=10):
    """Propagate seed scores. ``directed_edges`` must hold each weighted edge in both directions."""
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    seeds = set(seeds) & set(weighted_degree)
    scores = Counter({seed: 1 / len(seeds) for seed in seeds})
    for _ in range(iterations):
        next_scores = Counter({seed: 0.5 / len(seeds) for seed in seeds})
        for node, neighbour, weight in directed_edges:
            next_scores[neighbour] += (
                0.5 * scores[node] * weight / weighted_degree[node]
            )
        scores = +next_scores
    return scores


def core_numbers(graph):
    remaining = {node: set(neighbours) for node, neighbours in graph.items()}
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return cores


def count_triangles(graph, node):
    return sum(len(graph[node] & graph[neighbour]) for neighbour in graph[node]) // 2


def betweenness(graph):
    bfs_results = {node: search(graph, [node]) for node in graph}
    scores = dict.fromkeys(graph, 0.0)
    for s, t in combinations(graph, 2):
        (dist_s, paths_s), (dist_t, paths_t) = bfs_results[s], bfs_results[t]
        for node in dist_s.keys() - {s, t} if t in dist_s else ():
            if dist_s[node] + dist_t[node] == dist_s[t]:
                scores[node] += paths_s[node] * paths_t[node] / paths_s[t]
    return scores


def vectorized_betweenness(graph):
    """Compute betweenness for thousands of nodes, batching BFS with one matrix row per source."""
    nodes = list(graph)
    adjacency = np.array([[b in graph[a] for b in nodes] for a in nodes], float)

    def propagate(values):
        active_rows = values.any(axis=1)
        values[active_rows] = values[active_rows] @ adjacency
        return values

    path_counts = np.eye(len(nodes))
    levels = [np.eye(len(nodes), dtype=bool)]
    while (frontier := propagate(path_counts * levels[-1]) * (path_counts == 0)).any():
        path_counts += frontier
        levels.append(frontier > 0)
    delta = np.zeros_like(path_counts)
    for next_level, level in pairwise(levels[:0:-1]):
        delta += (
            level
            * path_counts
            * propagate(next_level * (1 + delta) / np.maximum(path_counts, 1))
        )
    return dict(zip(nodes, delta.sum(axis=0) / 2, strict=True))


def similar_pairs(graph, threshold=0.5, min_degree=5):
    eligible = sorted(node for node in graph if len(graph[node]) >= min_degree)
    overlaps = ((a, b, len(graph[a] & graph[b])) for a, b in combinations(eligible, 2))
    jaccard_pairs = (
        (a, b, n, n / (len(graph[a]) + len(graph[b]) - n)) for a, b, n in overlaps
    )
    return [pair for pair in jaccard_pairs if pair[3] >= threshold]


def modularity(graph, community):
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(community[a] == community[b] for a in graph for b in graph[a])
    volumes = Counter(community[a] for a in graph for _ in graph[a])
    return internal_degree / total_degree - sum(
        (vol / total_degree) ** 2 for vol in volumes.values()
    )


def module_rows(graph, memberships):
    rows = []
    for group, members in group_by_key(memberships).items():
        subgraph = {node: graph.get(node, set()) & members for node in members}
        sizes = [len(nodes) for nodes in connected_components(subgraph)]
        edge_count = sum(map(len, subgraph.values())) // 2
        rows.append((group, len(members), edge_count, len(sizes), max(sizes)))
    return rows


def group_by_key(pairs):
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def strong_component_rows(directed_edges):
    successors = defaultdict(set, group_by_key(directed_edges))
    reachable = {
        node: search(successors, [node])[0].keys()
        for edge in directed_edges
        for node in edge
    }
    scc_by_node = {
        node: {n for n in reachable[node] if node in reachable[n]} for node in reachable
    }
    return [
        (
            n,
            min(scc),
            len(scc),
            sum(n in successors[m] for m in scc),
            len(successors[n] & scc),
        )
        for n, scc in scc_by_node.items()
        if len(scc) > 1
    ]
