"""Readers and writers: Parquet input tables, header CSV files, report outputs."""
