"""Test data, comparisons and plain-Python versions of the jobs."""
