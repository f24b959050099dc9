"""Incremental batch updates for stored tables.

Each function commits one batch to a `Store`. Updates are idempotent and order-independent:
reordering batches, replaying them or retrying an interrupted one produces the same tables.
"""
