"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each ``*_sql`` module holds the DuckDB reference SQL for its sibling module; the tests compare their results.
"""
