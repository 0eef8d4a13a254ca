"""Structured Streaming versions of the curation jobs."""
