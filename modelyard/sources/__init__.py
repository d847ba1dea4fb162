"""Readers and writers: table schemas, Parquet tables, classic text layouts, split files."""
