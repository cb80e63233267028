"""Structured Streaming jobs that incrementally update ranges, counts, models and memberships."""
