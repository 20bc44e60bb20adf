"""Structured Streaming versions of counting, line ingest and request scoring."""
