"""Reporting tables that combine punctuality, geography and weather data."""
