"""Definitions and readers for the graph's public source data, in raw or Parquet format."""
