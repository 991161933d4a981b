"""Streaming views, each run until its input is fully consumed."""
