"""Batch jobs. Each takes input DataFrames and, if it writes output, a target warehouse."""
