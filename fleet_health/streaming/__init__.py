"""Structured Streaming jobs over the reading and prediction topics."""
