"""Data sources: landing tables, and broker-based or file-based topics."""
