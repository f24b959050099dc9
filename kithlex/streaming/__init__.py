"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a `Store`, and returns a writer for the caller to
configure with a trigger and start. Restarting a job neither loses nor duplicates rows.
"""
