"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that write files take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `*_sql` modules contain equivalent DuckDB reference queries, which the tests compare the jobs against.
"""
