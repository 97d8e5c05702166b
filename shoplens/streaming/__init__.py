"""Structured Streaming jobs over files landing in a folder."""
