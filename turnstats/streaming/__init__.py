"""Structured Streaming jobs over arriving move loads."""
