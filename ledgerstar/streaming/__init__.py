"""Structured Streaming jobs over landing tables that grow file by file."""
