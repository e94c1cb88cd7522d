"""Structured Streaming jobs over the viewing log."""
