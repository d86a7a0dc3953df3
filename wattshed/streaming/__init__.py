"""Structured Streaming jobs over landed responses and the revision feed."""
