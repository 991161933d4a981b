"""Analytics on stored ticks."""
