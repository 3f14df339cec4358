"""Readers and writers at the edges of every job: CSV, JSON config, Parquet, catalog."""
