"""Data sources and sinks: raw tables, CSV exports, stored tables and named files."""
