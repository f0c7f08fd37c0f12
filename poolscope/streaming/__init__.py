"""Structured Streaming jobs over landed raw pages."""
