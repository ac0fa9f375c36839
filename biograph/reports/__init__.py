"""Analytical reports on genes and diseases, computed from the knowledge graph."""
