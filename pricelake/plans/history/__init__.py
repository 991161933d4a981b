"""Analytics on daily bars."""
