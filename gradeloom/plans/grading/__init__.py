"""Queries on candidates and their grades."""
