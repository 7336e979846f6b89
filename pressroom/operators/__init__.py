"""Reusable DataFrame steps of the site build."""
