"""Data quality reports on feed deliveries and failures."""
