"""Join- and aggregation-based graph algorithms for undirected networks with high-degree hubs."""
