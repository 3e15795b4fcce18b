"""Structured Streaming jobs: ingest into Bronze and keep running state."""
