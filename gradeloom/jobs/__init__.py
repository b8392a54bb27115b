"""End-to-end batch jobs. Each takes DataFrames and paths, writes output and is safe to rerun."""
