"""Ingestion, storage and cleanup of findings that staff have dismissed."""
