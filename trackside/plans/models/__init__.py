"""Statistical models for delays, climate zones and station name matching."""
