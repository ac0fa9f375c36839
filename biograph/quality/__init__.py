"""Data quality: pre-build feed validation and post-build audits of the output tables."""
