"""Readers and writers: Parquet table folders, text and JSON lines, catalog tables and JDBC."""
