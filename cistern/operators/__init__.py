"""DataFrame transforms that take column names and thresholds as parameters."""
