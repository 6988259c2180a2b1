"""Structured Streaming jobs that incrementally update tables as exports and visits arrive."""
