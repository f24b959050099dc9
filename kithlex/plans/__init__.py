"""Predefined queries over a data directory.

Every public function in these modules takes a SparkSession and a directory containing the tables
defined in `kithlex.sources.tables`, and returns a DataFrame. Queries that write files or tables
do so under the shared scratch directory, then read the output back and return it.

A companion `<module>_sql` module provides DuckDB SQL reference queries, written for simplicity
rather than scale. The tests compare the results of the two implementations.
"""
