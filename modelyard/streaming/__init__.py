"""Structured Streaming jobs over the rating log: exactly-once ingest and running statistics."""
