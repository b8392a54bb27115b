"""Queries on items and their responses."""
