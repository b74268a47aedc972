"""Sources and sinks: Parquet tables, relational servers over JDBC, database files, named sources."""
