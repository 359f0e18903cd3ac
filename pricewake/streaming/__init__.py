"""Structured Streaming jobs: the hourly bar, filing and prediction feeds."""
