"""Maintenance jobs that repair the lake's zones and refresh derived tables."""
