"""Markdown reports and their charts, rendered on the executors."""
