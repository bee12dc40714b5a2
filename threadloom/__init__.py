"""threadloom: Spark-native processing of discussion-forum posts and threaded comments.

Every operator is a plain function from DataFrames to a DataFrame, built on Spark SQL
and Structured Streaming. I/O stays at the edges (``threadloom.sources``), so the same
operators serve batch tables and streams.
"""

__all__ = ["schemas", "session"]
