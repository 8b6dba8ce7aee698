"""Parquet storage that stays consistent across job interruptions and reruns."""
