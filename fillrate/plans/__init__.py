"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries use the default settings and tolerate invalid rows. Those that run a job use a temporary
workspace and first create the job's prerequisites, such as a trained model. To persist outputs or
change settings, call the jobs and operators directly.

Each module has a companion ``*_sql`` module with independent DuckDB SQL reference implementations
of the queries that can be expressed in SQL. The tests compare the two.
"""
