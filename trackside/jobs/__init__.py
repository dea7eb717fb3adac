"""The four pipeline stages, from source files to exported tables."""
