"""Scalability tests: shuffle size, memory use and driver traffic grow at most linearly."""
