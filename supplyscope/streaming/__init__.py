"""Structured Streaming versions of the running summaries."""
