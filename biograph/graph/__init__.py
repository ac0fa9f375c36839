"""Merge the build's tables into a single graph of nodes and edges, and export it in bulk."""
