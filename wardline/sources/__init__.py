"""Table I/O for Parquet directories, the versioned warehouse, SQL scripts and scratch storage."""
