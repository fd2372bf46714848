"""Predefined queries that run the library on a directory of Parquet input tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write output
use a new directory under `spark.checkpoint.dir` and return the data read back from it.

Where a result can be expressed in SQL, a `..._SQL` constant next to the query holds the DuckDB
equivalent, with the input tables as views. The tests compare the two.
"""
