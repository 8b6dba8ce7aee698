"""Spark clickstream analytics for a web shop's action log."""

__version__ = "0.1.0"
