"""Readers and writers: HTTP fetch, JSON, Parquet and catalog tables."""
