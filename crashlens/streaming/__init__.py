"""Structured Streaming jobs: landing-file loads, refresh merges, deduplication and running counts."""
