"""Predefined jobs that run against a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to a new subdirectory of the shared checkpoint directory. Each module
has a companion module of simple, unoptimized DuckDB SQL reference queries used by the tests.
"""
