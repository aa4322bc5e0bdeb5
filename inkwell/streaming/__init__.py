"""Structured Streaming jobs: ingest, count windows, exactly-once delivery, scoring and training."""
