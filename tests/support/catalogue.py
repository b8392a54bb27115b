"""Registry of the discovered queries, keyed by name."""

from gradeloom.plans.catalogue import discover_queries

QUERIES = discover_queries()
