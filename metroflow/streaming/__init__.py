"""Structured Streaming jobs: incremental ingest of landed files, live daily traffic."""
