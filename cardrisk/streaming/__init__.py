"""Structured Streaming jobs over the raw transaction feed and export files."""
