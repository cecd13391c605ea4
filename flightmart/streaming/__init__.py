"""Structured Streaming jobs over tables that grow by new files."""
