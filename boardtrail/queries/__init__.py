"""Named queries over a directory of raw Parquet tables. Each query is a function taking ``(spark, data_dir)``.

If the directory contains a built warehouse, reports read its tables instead of recomputing them.

Queries that write tables or files use a new directory under ``spark.checkpoint.dir`` and return the output
read back from it. To choose the output location, call the underlying job directly.
"""
