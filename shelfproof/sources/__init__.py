"""Table readers and writers: Parquet folders, snapshots, keyed tables and JDBC."""
