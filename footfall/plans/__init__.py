"""Predefined queries, each taking a SparkSession and a directory of the site's tables.

A plan applies an operator, report, job or model to those tables with its default settings. Plans
that run a job write to a new directory under ``spark.checkpoint.dir`` and return the stored output.

Where a plan's result can be expressed in SQL, a constant next to it holds a reference query in
DuckDB's dialect, written for clarity rather than scale. The tests check each plan against it.
"""
