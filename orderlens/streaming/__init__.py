"""Structured Streaming jobs over the raw shop tables."""
