"""Structured Streaming jobs: log alerts and export ingestion from landing folders."""
