"""Structured Streaming jobs: continuous ingestion, deduplication and alerting."""
