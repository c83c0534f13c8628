"""Structured Streaming versions of the ingest, index and change-follow jobs."""
