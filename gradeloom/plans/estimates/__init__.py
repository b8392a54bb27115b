"""Queries that fit a model."""
