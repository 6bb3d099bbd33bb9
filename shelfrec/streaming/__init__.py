"""Structured Streaming jobs over the shelf change feed."""
