"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
subfolder of the shared folder; call the underlying job to set the output path and parameters.

Each ``..._SQL`` constant is the DuckDB SQL equivalent of the corresponding query, over views named
after the tables. The tests check that both return the same result.
"""
