"""Scheduled jobs. Each takes its inputs and output paths, writes its results, and returns the stored data."""
