"""Scalability tests for shuffle size, storage usage and per-task data volume on large tables."""
