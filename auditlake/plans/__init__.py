"""Ready-to-run jobs that read from a directory of input tables.

Every job is a function `(spark, data_dir, *, options)` that returns a DataFrame. Jobs that write
output accept an `out` directory, defaulting to a new one under `spark.checkpoint.dir`. Jobs that
maintain a store, an archive or an upserted table can be rerun with the same `out`; the others fail
rather than overwrite existing output.
"""
