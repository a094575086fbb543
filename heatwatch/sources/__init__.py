"""Sources and sinks: raw CSV exports, stored tables, Parquet and Avro copies."""
