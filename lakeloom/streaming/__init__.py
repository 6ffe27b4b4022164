"""Structured Streaming jobs: file landing and silver upserts from new files."""
