"""Readers for the stored tables, raw API pages and the page archive."""
