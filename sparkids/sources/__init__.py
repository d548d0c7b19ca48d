"""Readers and writers: parquet tables, connection text files, CSV, model and
result stores."""
