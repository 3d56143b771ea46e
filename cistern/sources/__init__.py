"""Readers for landed pages, files and tables, and writers that commit atomically."""
