"""Structured Streaming jobs that incrementally update datasets, facets and usage tables."""
