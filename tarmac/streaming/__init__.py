"""Structured Streaming jobs over the topic and the ingest feed."""
