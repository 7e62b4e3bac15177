"""Predefined queries that run jobs against the standard tables in a data directory.

Every query is a function of ``(spark, data_dir)``. Outputs and checkpoints are written to a new
directory under ``spark.checkpoint.dir``. The ``*_SQL`` constant next to a query is its reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
