"""Readers and writers for CSV files and records, Parquet exports and the warehouse."""
