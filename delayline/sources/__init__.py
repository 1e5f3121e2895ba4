"""Sources and sinks: Parquet tables, message topics and serving tables."""
