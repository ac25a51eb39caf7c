"""Structured Streaming jobs: running counts, changelog files, landing."""
