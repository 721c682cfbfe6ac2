"""Restartable Structured Streaming jobs with exactly-once output."""
