"""Structured Streaming jobs over arriving player uploads."""
