"""Readers and writers for Parquet tables, CSV files, JSON records and relational databases."""
