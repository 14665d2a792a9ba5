"""Table I/O: CSV, Parquet, JDBC, versioned storage and scratch space."""
