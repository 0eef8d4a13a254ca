"""Readers of the review inputs and writers of curated outputs."""
