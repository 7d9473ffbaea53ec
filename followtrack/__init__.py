"""followtrack: Spark jobs that track public social-media profiles over time.

The library keeps a registry of accounts, turns landed collector responses into an
append-only history of profile observations (in batch or with Structured Streaming),
and answers questions about that history: leaderboards, trends, gaps, changes and the
health of the collector. Every operator is a function from DataFrames to DataFrames;
only ``sources`` and ``streaming`` touch storage.
"""

__all__ = ["schemas", "session"]
