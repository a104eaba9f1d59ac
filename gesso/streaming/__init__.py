"""Structured Streaming jobs that consume the artist and painting feeds."""
