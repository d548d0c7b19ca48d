"""Structured Streaming jobs over arriving uploads and login events."""
