"""Readers and writers: Parquet, CSV, JSON, JDBC and the shared working folder."""
