"""Structured Streaming versions of the snapshot and bureau jobs."""
