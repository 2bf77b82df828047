"""Readers for landed tables, pages and vendor responses."""
