"""Readers for the site's input tables."""

from pressroom.sources.tables import SCHEMAS, SiteTables, read_table

__all__ = ["SCHEMAS", "SiteTables", "read_table"]
