"""Readers and writers for Parquet tables, folders of CSV files and stored results."""
