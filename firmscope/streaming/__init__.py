"""Structured Streaming jobs: incremental scoring, stream dedup, stream counts and keyed profile upserts."""
