"""Structured Streaming jobs: change feeds, keyed upserts, live scoring."""
