"""Structured Streaming jobs that keep link lists, counts and checksums current."""
