"""Word counts and derived text statistics.

Operators take DataFrames with a `line` column and, where needed, `dataset`, `line_no` and
`loaded_ts`. Words are matched exactly and sorted by their UTF-8 bytes. Null lines yield no words.
"""
