"""Structured Streaming jobs that incrementally update stored tables from readings, fetches and reports."""
