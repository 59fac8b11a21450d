"""Predefined queries over a directory of tables, each a function of `(spark, data_dir)`.

A plan passes feed tables to a rule or job with the shop's default parameters. Plans that run a job
give it a fresh scratch directory and return its output. Each `*_sql` module provides reference
DuckDB SQL for the corresponding plan module, which the tests use to verify the results.
"""
