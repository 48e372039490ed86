"""Table sources and sinks: Parquet tables with declared schemas, stored station pages, JDBC scans."""
