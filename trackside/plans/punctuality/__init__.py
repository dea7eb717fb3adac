"""Versioning, data quality, route and network analysis for punctuality records."""
