"""Readers of the raw inputs: Parquet tables, CSV files and the metadata service."""
