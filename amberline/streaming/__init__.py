"""Structured Streaming jobs that incrementally update stored tables as delivery files arrive."""
