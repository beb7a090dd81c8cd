"""Structured Streaming jobs.

Each ``start_`` function takes a lake and a streaming DataFrame and returns the running query.
With an ``interval``, the query runs until stopped; otherwise it processes all available data and terminates.
On restart, it resumes from its checkpoint without losing or duplicating rows.
"""
