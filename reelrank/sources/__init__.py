"""Readers and writers: stored Parquet tables, delivered CSV lines, result files, catalog tables."""
