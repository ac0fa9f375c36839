"""Storage layer: intermediate tables, output tables and file system utilities."""
