"""Batch jobs that write files or update stored tables."""
