"""Structured Streaming versions of the per-record and running jobs."""
