"""Structured Streaming jobs: tick publishers, raw zone ingestion consumers and live views."""
