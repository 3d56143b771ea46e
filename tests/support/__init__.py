"""Shared test helpers and pure-Python reference implementations."""
