"""Ingestion, validation and change tracking for the staff directory's raw history."""
