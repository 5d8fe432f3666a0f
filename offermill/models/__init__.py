"""Models trained on offer data."""
