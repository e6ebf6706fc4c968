"""Predefined queries over a folder of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write a store, an index or files use a new folder under `spark.checkpoint.dir`.
"""
