"""Electric vehicle pipeline: registration file staging, mart loading and trend analysis."""
