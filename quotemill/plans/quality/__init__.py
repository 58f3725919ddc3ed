"""Data quality audits of the pollers, topics and quote archive."""
