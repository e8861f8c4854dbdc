"""Structured Streaming jobs over the feeds, restartable with exactly-once outputs."""
