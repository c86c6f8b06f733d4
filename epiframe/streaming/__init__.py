"""Structured Streaming ingestion of case reports and arrival monitors."""
