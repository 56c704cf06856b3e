"""Writers: keyed Parquet tables, snapshots, audit and quality tables, JDBC staging loads."""
