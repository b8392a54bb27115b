"""Analyses implemented as DataFrame transformations over the tables in ``gradeloom.model``."""
