"""Readers and writers: delivered tables, delimited files and Parquet sinks."""
