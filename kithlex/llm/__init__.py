"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffling; within each task, NumPy and Arrow process batches of
bounded size. Nothing else in the library depends on this subpackage.

All operators read only the columns listed in their docstrings, so extra columns may have any
name or content. Text is never truncated, and empty input produces no rows.
"""
