"""tessera: Spark jobs for tweet, text, search, monitoring and block-store data.

Every job is a chain of DataFrame operations: sources turn raw tables into typed
DataFrames, operators transform DataFrames into results, sinks write results,
plans wire the three together for one named job, and streaming runs the same
operators incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
