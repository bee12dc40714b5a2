"""Structured Streaming jobs: live feeds, topic replay, stream deduplication."""
