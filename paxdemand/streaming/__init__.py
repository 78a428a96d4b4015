"""Structured Streaming and merge-based incremental jobs."""
