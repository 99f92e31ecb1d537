"""Structured Streaming jobs: micro-batch runners, windows, stateful counts and ingest."""
