"""Readers and writers for the file formats in which the feeds are published."""
