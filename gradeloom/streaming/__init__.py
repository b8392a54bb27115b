"""Structured Streaming jobs that incrementally update stored tables.

Marks and corrections can arrive weeks late and must still be counted, so no job uses a watermark.
Each job keeps its checkpoint and tables under one folder, and applies every batch exactly once:
arrival order, batch sizes and restarts do not affect the stored results.
"""
