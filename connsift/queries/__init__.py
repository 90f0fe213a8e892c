"""Predefined jobs that run on a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Output files are written to a new
folder, named after the job, in the cluster's shared folder. The ``*_sql`` modules provide equivalent
DuckDB SQL for the jobs with exact results, which the tests use as a reference.
"""
