"""Structured Streaming jobs: incremental dump ingest and comment activity."""
