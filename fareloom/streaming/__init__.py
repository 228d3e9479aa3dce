"""Structured Streaming utilities: deduplication and exactly-once sinks."""
