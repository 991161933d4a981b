"""Pipelines that ingest vendor bars and ticks into the lake."""
