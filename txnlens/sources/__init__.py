"""Readers and writers: Parquet tables, CSV files, JDBC tables and the event topic."""
