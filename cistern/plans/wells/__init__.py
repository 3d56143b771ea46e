"""Water well pipeline: load paginated well register downloads into a mart and report on it."""
