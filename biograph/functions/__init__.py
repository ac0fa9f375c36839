"""Column expressions for text, numbers, identifiers and statistics."""
