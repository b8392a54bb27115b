"""Queries on uploaded CSV exports."""
