"""Readers for Parquet tables and CSV files, and the shared scratch space."""
