"""Structured Streaming jobs that never drop late data and resume after any interruption."""
