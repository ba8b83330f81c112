"""Structured Streaming jobs over arriving snapshot files and bucket notifications."""
