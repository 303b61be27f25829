"""Readers and writers: Parquet tables, the message topic and the SQL tables."""
