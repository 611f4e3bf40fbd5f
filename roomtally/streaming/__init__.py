"""Structured Streaming jobs over landed update extracts."""
