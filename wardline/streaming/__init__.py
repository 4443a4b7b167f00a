"""Streaming jobs that incrementally update warehouse tables as feed files arrive.

They take the same directories as the jobs in `wardline.plans`. By default, a job processes all
available files and returns its table, so it can run on a schedule; with an `interval`, it runs
indefinitely. `files_per_batch` limits the micro-batch size. Results are unaffected by these options,
restarts, or out-of-order and duplicate deliveries.

No job sets a watermark, because late data must never be dropped. State and lookup data are stored
in tables partitioned by key, and each micro-batch reads and rewrites only the partitions for its
own keys.

`sql/` holds a DuckDB reference query for each final table, which the tests compare against.
"""
