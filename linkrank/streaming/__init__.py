"""Structured Streaming jobs over the crawler link feed."""
