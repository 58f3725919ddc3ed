"""Window, pairwise and graph operators that stay parallel under heavy key skew."""
