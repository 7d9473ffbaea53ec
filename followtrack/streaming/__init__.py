"""Structured Streaming jobs over landed collector responses."""
