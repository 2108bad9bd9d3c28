"""Predefined jobs that run on a directory of input tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write files also take an
output path, which defaults to a new directory under `spark.checkpoint.dir`.
"""
