"""Build daily weather, monthly aggregates and weather events from archive responses and daily readings."""
