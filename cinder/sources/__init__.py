"""Readers and writers: Parquet tables, files, catalog tables and stream sources."""
