"""Batch jobs that maintain the lakehouse: ingestion, builds, validation, releases and repairs."""
