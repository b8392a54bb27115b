"""Queries that replay the tables through the streaming jobs."""
