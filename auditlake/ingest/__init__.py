"""Batch jobs that ingest feeds into the event store and maintain its state."""
