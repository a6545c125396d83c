"""Structured Streaming ingestion of the CSV landing area."""
