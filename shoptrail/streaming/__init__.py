"""Structured Streaming jobs over user actions. Late-arriving rows are never dropped."""
