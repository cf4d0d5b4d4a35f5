"""Structured Streaming jobs: survey rows and daily reports arriving over time."""
