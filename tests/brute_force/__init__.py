"""Brute-force reference implementations of the built-in queries, without Spark or SQL.

Each public function is named after a query, takes the data directory and returns the expected rows.
"""

import inspect

from tests.brute_force import friends, runs, words

EXPECTED = {
    name: function
    for module in (friends, runs, words)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
