"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

The input directory is either a warehouse or a set of `<table>.parquet` files. Jobs that write also
take an `output_dir`: a warehouse initialized with a copy of the input's stored tables and used for all
later reads and writes of those tables. Feeds are always read from the input, which is never modified.
Without an `output_dir`, a job does a dry run in a new warehouse under `spark.checkpoint.dir`.

`sql/` contains DuckDB reference queries that the tests use to verify the results of jobs that write.
"""
