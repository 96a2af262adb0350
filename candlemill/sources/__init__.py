"""Readers for Parquet tables, directory listings and delivered CSV files."""
