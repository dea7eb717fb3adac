"""Generic DataFrame operators with no train or weather domain logic."""
