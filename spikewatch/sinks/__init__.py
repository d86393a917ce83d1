"""Table layouts for landing and merging results."""
