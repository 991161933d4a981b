"""Models trained on daily bars."""
