"""Named queries over an extract: a folder with one Parquet table for each input.

Each query takes a SparkSession and the folder path, and returns a DataFrame. A query that wraps a
job runs it against new, empty tables in scratch storage and returns the stored output. The
adjacent .sql files are independent DuckDB reference implementations used by the tests.
"""
