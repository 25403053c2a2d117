"""Models trained on the prepared tables."""
