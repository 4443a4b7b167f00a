"""Read-only reports. Each takes `Tables` plus its own arguments and returns a DataFrame.

No report forces a table broadcast. Spark broadcasts a join side when file sizes or runtime shuffle
statistics show it is small, and otherwise splits the skewed partitions. Sorted reports use a unique
column as the last sort key, which lets the sort distribute tied rows across tasks.

`sql/` holds a DuckDB reference query for each report, which the tests compare results against.
"""
