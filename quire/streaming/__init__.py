"""Structured Streaming jobs with exactly-once, append-only outputs."""
