"""Scheduled jobs that load and repair the lake. Each can be rerun without duplicating rows."""
