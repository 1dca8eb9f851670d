"""Readers: the service's Parquet tables, delimited text and zip archives."""
