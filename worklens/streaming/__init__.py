"""Structured Streaming jobs that incrementally update tables as pages or time entries arrive."""
