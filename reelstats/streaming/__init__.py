"""Structured Streaming jobs over delivered lines and score requests."""
