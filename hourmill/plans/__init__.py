"""Predefined queries over a directory of loan feed tables.

Each query is a function of ``(spark, data_dir)`` that passes those tables to operators and jobs.
Queries that write output use a new directory under ``spark.checkpoint.dir``, never ``data_dir``.
See the README for table descriptions.
"""
