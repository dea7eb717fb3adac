"""Resolve free-text station labels to catalogue entries, coordinates and administrative areas."""
