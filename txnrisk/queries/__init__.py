"""Predefined queries over a directory of Parquet tables, each a function of `(spark, data_dir)`.

The directory contains one `<name>.parquet` per table; see the README for the list. Queries that run a full
job write their tables, reports and checkpoints to a new directory under `spark.checkpoint.dir`. Each module
has a matching `_sql` module with equivalent DuckDB SQL, which tests use as a reference implementation.
"""
