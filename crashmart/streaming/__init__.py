"""Structured Streaming jobs that update tables as reports arrive, with exactly-once semantics."""
