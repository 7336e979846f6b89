"""Incremental jobs over the scan stream."""
