"""Individual steps of the ingestion pipelines, each run in isolation."""
