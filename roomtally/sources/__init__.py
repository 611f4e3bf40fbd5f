"""Readers and writers: Parquet tables, CSV extracts and the committed store."""
