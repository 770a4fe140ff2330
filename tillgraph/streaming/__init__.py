"""Structured Streaming jobs over arriving transaction rows and files."""
