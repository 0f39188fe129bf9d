"""Batch jobs, grouped by subject area.

A job is a function ``job(spark, data_dir, warehouse_dir=None, *, options...)`` that returns its result as a
DataFrame. ``data_dir`` contains the landed source files and, optionally, a snapshot of the raw tables.
``warehouse_dir`` is where tables are stored; if omitted, the job does a dry run that writes to a scratch directory.

Jobs are defined alongside the DataFrame transformations they use. Each package's ``sql`` module provides
reference queries in plain DuckDB SQL, which the tests compare with the job output.
"""
