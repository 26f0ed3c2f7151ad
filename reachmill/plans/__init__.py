"""Named queries that take a Spark session and an input data directory and return a DataFrame.

Plans that also write files put them under `output_dir`, which defaults to a new directory inside
`spark.checkpoint.dir`. Where a plan can be expressed in SQL, the matching `_sql` module provides a
DuckDB reference query, written for clarity rather than speed, and the tests compare the two results.
"""
