"""Structured Streaming jobs: running precinct totals and running co-voting counts."""
