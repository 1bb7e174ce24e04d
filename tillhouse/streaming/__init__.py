"""Restartable Structured Streaming jobs and their state and output tables."""
