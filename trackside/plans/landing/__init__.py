"""Ingestion of raw CSV files into validated, typed rows."""
