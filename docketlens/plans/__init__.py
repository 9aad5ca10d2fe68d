"""Batch jobs.

Each job takes a SparkSession and the directory of its input tables, and returns a DataFrame. Jobs
that also write tables take ``out_dir``, which defaults to a new directory under the shared
checkpoint directory. The ``*_SQL`` constant after each job is the equivalent DuckDB query; the
tests compare their results.
"""
