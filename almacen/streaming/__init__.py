"""Structured Streaming jobs: incremental merges, deduplication, watermarks."""
