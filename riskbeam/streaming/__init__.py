"""Structured Streaming jobs over the landing zone of feed files."""
