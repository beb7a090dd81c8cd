"""Batch jobs. Each takes a lake, reads and writes its catalog tables, and is safe to rerun."""
