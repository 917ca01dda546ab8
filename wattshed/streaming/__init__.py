"""Structured Streaming jobs that incrementally update stored tables as feed data arrives."""
