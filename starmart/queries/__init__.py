"""Every job and report as a function of `(spark, data_dir)`, run on a directory of input tables.

See `sources.dataset.Dataset` for the directory layout. The input is read-only: a job that writes
tables uses a new warehouse under `spark.checkpoint.dir` and returns them as stored.

Where a result can be expressed in SQL, a `..._SQL` constant next to the function provides a DuckDB
reference query, independent of the Spark code. The tests compare the two results.
"""
