"""Machine learning on the graph: label prediction, link prediction and node embeddings."""
