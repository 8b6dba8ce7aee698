"""Idempotent jobs that write or update stored tables."""
