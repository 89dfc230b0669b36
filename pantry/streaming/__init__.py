"""Structured Streaming jobs over delivered recipe files."""
