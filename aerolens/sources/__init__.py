"""Sources and sinks: table reads, landed JSON payloads and the hourly Parquet store."""
