"""Readers and writers for input tables, topics, lake zones and streaming sinks."""
