"""Structured Streaming jobs: submissions and report requests arriving over time."""
