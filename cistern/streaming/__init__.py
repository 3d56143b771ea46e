"""Structured Streaming versions of the load jobs. Each job starts a query and returns it.

By default a query processes all available data and stops, so a scheduler can restart it later;
pass ``every="5 minutes"`` to keep it running. The output tables are the only state, so no
watermark is needed to bound it and late data is never dropped.
"""
