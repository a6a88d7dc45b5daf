"""Structured Streaming jobs: layer tables, deduplication, windows, late data, quarantine."""
