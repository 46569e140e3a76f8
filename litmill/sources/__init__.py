"""Readers and writers at the edges: Parquet tables, landed CSV and XML files, sinks."""
