"""Readers and writers for Parquet tables, text logs, CSV reports and incremental tables."""
