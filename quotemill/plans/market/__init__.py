"""Charts and market analytics over the quote archive."""
