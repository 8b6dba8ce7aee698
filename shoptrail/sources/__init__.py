"""Data sources for actions: the raw text log, the action table, Parquet tables and streams."""
