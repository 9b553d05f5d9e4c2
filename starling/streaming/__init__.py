"""Structured Streaming jobs: raw ingest, event-time counts and latest-row state."""
