"""Structured Streaming jobs: incremental bronze ingest and running monitors of applications."""
