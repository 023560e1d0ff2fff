"""Batch jobs: the daily load and its steps.

Each entry point takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that
write also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
``x_sql`` module holds DuckDB reference queries for module ``x``, and the tests compare their results.
"""
